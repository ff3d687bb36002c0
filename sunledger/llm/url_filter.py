"""Allow or block pages using rules on the URL host and path.

With the host labels reversed (``org.example.www.``), matching a host and its subdomains is a prefix
match, just like matching a path and its subpaths. One prefix sweep finds the rule hosts matching
each URL, and a second finds the matching paths for each of those hosts. Rules are never broadcast,
so this scales to millions of rules.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    rand,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    translate,
    when,
)

from sunledger.llm.frames import clean_text
from sunledger.llm.prefix_sweep import find_matching_prefixes, sample_fraction
from sunledger.workspace import new_scratch_path, materialise

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule DataFrame from a short list of (verdict, host, path) tuples."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(inline(typed_rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id, url``).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased. The path
    runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``verdict, host, path``) matches its host and all subdomains if its path is a prefix of
    the URL path. An empty or null rule host or path is a wildcard; a rule with a null verdict is
    ignored. The longest combined host and path takes precedence, then the longer host, then block
    over allow. If no rule matches, ``rule`` is null and the verdict is ``default``. Ids may be null
    or duplicated, and either table may be empty. URLs are compared without truncation; other
    columns are ignored.
    """
    rules = materialise(_normalise_rules(rules))
    url = clean_text("url")
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    fraction = sample_fraction(pages.sparkSession, pages.count() + rules.count())
    by_host = _match_host_rules(parsed_urls, rules, fraction)
    unmatched = by_host.filter("kind = 'unruled'")

    page = struct("serial", *parsed_urls.columns).alias("point")
    host_matches = by_host.filter("kind != 'unruled'").withColumn(
        "host_key", explode("stack")
    )
    precedence = struct(length("rule"), length("host_key"), "rule", "verdict")
    by_path = find_matching_prefixes(
        host_matches.select(_path_key(), page),
        rules.select(_path_key(), precedence.alias("entry")),
        host_matches.filter("kind = 'sampled'").select(_path_key(), page),
        fraction,
    )
    best_rules = by_path.groupBy("point").agg(F.max(array_max("stack")).alias("best"))
    matched = best_rules.select("point.*", "best.rule", "best.verdict")
    all_pages = matched.unionByName(unmatched, allowMissingColumns=True)
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return all_pages.select(*parsed_urls.columns, "rule", verdict)


def _match_host_rules(
    parsed_urls: DataFrame, rules: DataFrame, fraction: float
) -> DataFrame:
    """Materialise each URL with its matching rule hosts in ``stack``, partitioned by ``kind``.

    ``kind`` is ``unruled`` (no host match), ``ruled`` (matched) or ``sampled`` (matched and in the
    sample). Partition pruning lets later steps read only the kinds they need.
    """
    points = parsed_urls.select(
        _host_key("host").alias("key"), struct("*").alias("point")
    )
    hosts = rules.select(col("host_key").alias("key"), col("host_key").alias("entry"))
    matches = find_matching_prefixes(
        points, hosts.distinct(), points.sample(fraction, 0), fraction
    )
    kind = when(size("stack") == 0, "unruled").when(rand(0) < fraction, "sampled")
    # The row id distinguishes duplicate rows. Writing it out keeps it stable across reads.
    row_id = monotonically_increasing_id().alias("serial")
    rows = matches.select(
        "point.*", "stack", row_id, kind.otherwise("ruled").alias("kind")
    )
    scratch_path = new_scratch_path(rows.sparkSession, "scratch")
    rows.write.parquet(scratch_path, partitionBy="kind")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(clean_text("host")).alias("host")
    path = clean_text("path").alias("path")
    valid_rules = rules.filter(col("verdict").isNotNull())
    strictest_verdict = max_by("verdict", struct(col("verdict") == BLOCK, "verdict"))
    deduplicated = valid_rules.groupBy(host, path).agg(
        strictest_verdict.alias("verdict")
    )
    rule = concat("host", "path").alias("rule")
    return deduplicated.select(
        _host_key("host").alias("host_key"), "path", rule, "verdict"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: str) -> Column:
    """Reverse the host labels and end each with a dot, so that only whole labels match."""
    reversed_host = array_join(reverse(split(host, r"\.")), ".")
    return when(col(host) == "", "").otherwise(concat(reversed_host, lit(".")))


def _path_key() -> Column:
    return concat("host_key", lit("#"), "path").alias("key")
