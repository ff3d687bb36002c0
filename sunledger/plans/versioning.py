"""Jobs that diff, audit and export published deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, when

from sunledger.functions.times import to_utc_date
from sunledger.operators import lineage, scoring
from sunledger.operators.joins import join_summary, join_summaries, stack
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import Outputs
from sunledger.schemas import BACKTEST, CREATED, SERIES
from sunledger.sources.published import read_published
from sunledger.sources.publishing import export_publications
from sunledger.sources.versions import assign_batch_numbers, trace_lineage, with_states
from sunledger.workspace import checkpoint_summary, checkpoint_with_size

_HORIZON_BAND = "0-36"


def _named_pairs(versions: DataFrame) -> DataFrame:
    pairs = lineage.version_pairs(
        versions, [*BACKTEST, "model_name_1"], ["model", "batch_no"]
    )
    side_a, side_b = (
        versions.select("publication", *SERIES, "batch_no").toDF(
            side, *BACKTEST, f"model_{side}", f"batch_{side}"
        )
        for side in lineage.PAIR
    )
    return pairs.join(side_a, "a").join(side_b.drop(*BACKTEST), "b")


def _scores_on_shared_runs(errors: DataFrame, run_diffs: DataFrame) -> DataFrame:
    shared_runs = run_diffs.filter(lineage.is_shared_init()).select(
        *lineage.PAIR, CREATED
    )
    cases = join_summary(
        errors, lineage.explode_pair_sides(shared_runs), ["publication", CREATED]
    )
    side_keys = [*lineage.PAIR, "sign"]
    by_horizon = scoring.error_by_horizon(cases, side_keys)
    by_band = scoring.error_by_band(
        by_horizon, side_keys, {_HORIZON_BAND: scoring.HORIZON_BANDS[_HORIZON_BAND]}
    )
    score_columns = [
        when(col("sign") == sign, col(score)).alias(f"{score}_{side}")
        for score in ("mae", "mbe")
        for side, sign in lineage.SIDE_SIGNS.items()
    ]
    return by_band.select(*lineage.PAIR, *score_columns)


def diff_release_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compare the published versions of a model run by run, and score them on their shared runs.

    The input must contain the published directories and the national readings. Each publication is
    a version, regardless of its dates. Versions with the same backtest and first model name are
    compared pairwise. Returns one row per pair with counts of lost, added, equal and changed runs,
    whether one side contains all rows of the other, and both sides' errors up to 36 hours.

    The reports map each model and batch number to its file, list the runs that differ, and give
    each version's errors by horizon. ``names`` selects files and assigns them short model names.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    published = read_published(
        spark, inputs.published_folders(or_any=bool(names)), names
    )
    versions = checkpoint_summary(assign_batch_numbers(published.files))
    named_pairs = checkpoint_with_size(_named_pairs(versions))
    pairs = named_pairs.select(*lineage.PAIR)
    run_diffs = checkpoint_summary(
        lineage.compare_runs(pairs, published.rows, published.runs)
    )

    version_keys = [*SERIES, "batch_no"]
    joined = scoring.join_actuals(published.rows, inputs.national_actuals())
    errors = scoring.forecast_errors(joined)
    version_errors = join_summary(
        errors, versions.select("publication", *version_keys), ["publication"]
    )
    differing_runs = join_summary(
        run_diffs.filter(col("change") != "equal"), named_pairs, lineage.PAIR
    )
    label_columns, diff_columns = (
        df.drop(*lineage.PAIR).columns for df in (named_pairs, run_diffs)
    )
    outputs.reports(
        versions=versions.select(*version_keys, "file_name"),
        differing_runs=differing_runs.select(*label_columns, *diff_columns),
        error_by_horizon=scoring.error_by_horizon(version_errors, version_keys),
    )
    summaries = lineage.summarise_pairs(pairs, run_diffs), _scores_on_shared_runs(
        errors, run_diffs
    )
    return join_summaries(named_pairs, *summaries, keys=lineage.PAIR).drop(
        *lineage.PAIR
    )


def audit_publications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """List every file in the published directories with its validation state.

    Returns one row per publication, with its zero-based directory index and one of these states:

    - ``current``: no other file of the same model and version shares a run with it.
    - ``superseded``: the file in ``held_by`` contains all of its rows, so it can be archived.
    - ``conflicting``: it shares runs with a file of the same version, and neither is a superset.
    - ``damaged``: its rows no longer match its checksum. Republish to restore it.
    - ``unfinished``: the write started but has no completion marker. Republish to complete it.
    - ``stale``: it is a ``.csv`` and a ``.csv.gz`` of the same name exists.

    Rows in the first three states also include row and init counts, and whether the dates in the
    file name match the first and last run. A damaged file never supersedes another. Files from
    other writers have no checksum, so only their dates are checked. Problems are reported, but no
    publication is modified. ``names`` selects files and assigns them short model names.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    roots = inputs.published_folders(or_any=bool(names))
    published = read_published(spark, roots, names, pass_over_damaged=True)
    file_runs = stack(published.runs, published.files.select("publication"))
    file_stats = file_runs.groupBy("publication").agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        count(CREATED).alias("inits"),
        array(F.min(to_utc_date(CREATED)), F.max(to_utc_date(CREATED))).alias("dates"),
    )
    files = with_states(published, trace_lineage(published)).join(
        file_stats, "publication", "left"
    )
    dates_agree = (col("dates") == array("start_date", "end_date")).alias("dates_agree")
    id_columns = [*SERIES, "folder_no", "batch_no", col("stem").alias("name")]
    audit = files.select(
        *id_columns, "state", "held_by", "row_count", "inits", dates_agree
    )
    stored = outputs.table("publications", audit)
    needs_attention = ~col("state").isin("current", "superseded") | ~col("dates_agree")
    outputs.findings("publications_that_need_attention", stored.filter(needs_attention))
    return stored


def hand_over_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each published delivery as a single sorted gzip CSV file, readable without Spark.

    The input is the published directories and the output is the recipient's directory or bucket.
    Each file has one header and keeps its published name, in a directory per backtest and model.
    A partial write never appears as a complete file, and rerunning writes only missing files.
    Returns the lines of the exported files, read back from the destination.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, input_dir, output_dir)
    return export_publications(
        read_published(spark, inputs.published_folders()), outputs.folder
    )
