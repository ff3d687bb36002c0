"""Version resolution for models with multiple publications.

A *release* is a model's standard name with the dates removed. A publication is superseded only if
another in the same release is verified to contain all its rows, regardless of dates or folder.
If a model still has multiple series, each is labelled ``<model>@<version>``. Series that share a
version also get a ``#1``, ``#2``, ... suffix in date order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    dense_rank,
    isnull,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from sunledger.operators import lineage
from sunledger.operators.joins import join_summary, join_summaries, stack
from sunledger.schemas import BACKTEST, DELIVERY_COLUMNS, SERIES
from sunledger.sources.published import Published
from sunledger.workspace import checkpoint_summary

_RELEASE_KEYS = (*SERIES, "release")
_DATE_ORDER = ("start_date", "end_date", "batch_no", "folder_no", "publication")


def version_sort_key() -> Column:
    """Return a key that sorts ``forecast_version`` by numeric prefix first, e.g. 9, 9c, 10."""
    numeric_prefix = regexp_extract("forecast_version", r"\A\d+", 0).try_cast("long")
    return struct(numeric_prefix, "forecast_version")


def trace_lineage(published: Published) -> DataFrame:
    """Annotate each eligible publication with its lineage within its release.

    ``held_by`` names the latest non-superseded publication that contains all its rows. If there is
    none, ``overlaps`` flags whether it shares an init time with another non-superseded publication.
    """
    release = regexp_replace("stem", r"__?(start|end)_date=[^_]*", "")
    files = published.files.withColumn("release", release)
    pairs = checkpoint_summary(lineage.version_pairs(files, _RELEASE_KEYS, _DATE_ORDER))
    if pairs.isEmpty():
        return files.withColumns(
            {"held_by": lit(None).cast("string"), "overlaps": lit(False)}
        )

    comparisons = checkpoint_summary(
        lineage.compare_runs(pairs, published.rows, published.runs)
    )
    candidates = files.select("publication", "stem", struct(*_DATE_ORDER)).toDF(
        "holder", "name", "at"
    )
    superseded = checkpoint_summary(
        lineage.superseded(lineage.summarise_pairs(pairs, comparisons))
        .join(candidates, "holder")
        .groupBy("publication")
        .agg(max_by("name", "at").alias("held_by"))
    )
    conflicts = (
        comparisons.filter(lineage.is_shared_init()).select(*lineage.PAIR).distinct()
    )
    for side in lineage.PAIR:
        conflicts = conflicts.join(
            superseded.select("publication").toDF(side), side, "left_anti"
        )
    overlapping = lineage.explode_pair_sides(conflicts).select(
        "publication", lit(True).alias("overlaps")
    )
    statuses = join_summaries(superseded, overlapping, keys=["publication"])
    return checkpoint_summary(
        files.join(statuses, "publication", "left").fillna(False, "overlaps")
    )


def _filter_current(lineage_df: DataFrame) -> DataFrame:
    return lineage_df.filter(isnull("held_by")).drop("held_by")


def with_states(published: Published, lineage_df: DataFrame) -> DataFrame:
    """Add ``state`` to the output of ``trace_lineage`` and append the skipped publications."""
    state = (
        when(col("held_by").isNotNull(), "superseded")
        .when(col("overlaps"), "conflicting")
        .otherwise("current")
    )
    return stack(lineage_df.withColumn("state", state), published.passed_over)


def get_excluded_publications(published: Published, lineage_df: DataFrame) -> DataFrame:
    """Return the publications that contribute no rows to any series, with the exclusion reason."""
    excluded = with_states(published, lineage_df).filter(
        ~col("state").isin("current", "conflicting")
    )
    return excluded.select(*SERIES, "folder_no", "file_name", "state", "held_by")


def _label_series(files: DataFrame, is_standalone: Column) -> DataFrame:
    """Label each standalone publication as its own series, and group the rest by release."""
    series_key = struct("release", when(is_standalone, struct(*_DATE_ORDER)))

    def has_multiple_series(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols)
        return F.min("unit").over(window) != F.max("unit").over(window)

    version_keys = (*SERIES, "forecast_version")
    series_rank = dense_rank().over(Window.partitionBy(*version_keys).orderBy("unit"))
    versioned_name = concat_ws("@", "model", coalesce("forecast_version", lit("")))
    label = (
        when(
            has_multiple_series(*version_keys),
            concat_ws("#", versioned_name, series_rank),
        )
        .when(has_multiple_series(*SERIES), versioned_name)
        .otherwise(col("model"))
    )
    return files.withColumn("unit", series_key).withColumn("model", label).drop("unit")


def to_standalone_series(lineage_df: DataFrame) -> DataFrame:
    """Return non-superseded publications from ``trace_lineage``, each with its own ``model``."""
    return checkpoint_summary(_label_series(_filter_current(lineage_df), lit(True)))


def to_deliveries(published: Published) -> DataFrame:
    """Combine the published rows so that each run in a series comes from a single publication.

    A release's files become batches of one series, unless any two of them share an init time.
    """
    any_overlap = bool_or("overlaps").over(Window.partitionBy(*_RELEASE_KEYS))
    current = _filter_current(trace_lineage(published))
    files = _label_series(current.withColumn("overlaps", any_overlap), col("overlaps"))
    batch_no = F.row_number().over(Window.partitionBy(*SERIES).orderBy(*_DATE_ORDER))
    series = files.select("publication", *SERIES, batch_no.alias("batch_no"))
    deliveries = join_summary(published.rows, series, ["publication"])
    return deliveries.select(*SERIES, "batch_no", *DELIVERY_COLUMNS)


def assign_batch_numbers(files: DataFrame) -> DataFrame:
    """Assign each publication a ``batch_no`` that is unique within its model.

    Keep the folder-derived numbers if they are all non-null and unique for the model. Otherwise,
    renumber its publications from 1, ordered by version and then date.
    """
    model_window = Window.partitionBy(*SERIES)
    is_unique = count("batch_no").over(Window.partitionBy(*SERIES, "batch_no")) == 1
    row_number = F.row_number().over(
        model_window.orderBy(version_sort_key(), *_DATE_ORDER)
    )
    batch_no = when(
        bool_and("is_unique").over(model_window), col("batch_no")
    ).otherwise(row_number)
    return (
        files.withColumn("is_unique", is_unique)
        .withColumn("batch_no", batch_no)
        .drop("is_unique")
    )


def resolve_released_versions(deliveries: DataFrame, releases: DataFrame) -> DataFrame:
    """Strip the version suffix from the series that matches each model's entry in ``releases``.

    Raises ``ValueError`` if a model has multiple series and ``releases`` does not identify one.
    """
    labelled = deliveries.withColumnRenamed("model", "label")
    label = col("label")
    released_label = when(label == concat_ws("@", "model", "forecast_version"), label)
    selected_labels = checkpoint_summary(
        labelled.filter(label.contains("@"))
        .select(*BACKTEST, label)
        .distinct()
        .withColumn("model", regexp_replace(label, r"@[^@]*\z", ""))
        .join(releases, "model")
        .groupBy(*SERIES)
        .agg(F.max(released_label).alias("label"))
    )
    if ambiguous := selected_labels.filter(label.isNull()).first():
        raise ValueError(
            f"backtest {ambiguous.backtest_id} has several publications of {ambiguous.model}, and "
            "model_releases does not single one out; give only the one to extend as input"
        )
    joined = join_summary(labelled, selected_labels, [*BACKTEST, "label"], "left")
    return joined.withColumn("model", coalesce("model", label)).select(
        *deliveries.columns
    )
