"""The forecast cube: one ``hindcast`` per run, horizon, region and output label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    is_valid_utf8,
    lag,
    lit,
    min_by,
    pmod,
    posexplode,
    signum,
    when,
    xxhash64,
)

from sunledger.functions.numbers import nan_to_null
from sunledger.functions.times import add_minutes, horizon_mins
from sunledger.operators.forecasts import pivot_quantiles
from sunledger.schemas import (
    NATIONAL_GSP_ID,
    OUTPUT_LABELS,
    PERIOD_MINS,
    QUANTILES,
    SERIES,
)
from sunledger.shares import repartition_by_row_count

# Column names used for the init time in model output, in order of preference.
INIT_COLUMNS = ("forecast_init_time", "init_time_utc", "Init Time")

RUN_FILE_KEYS = ("file_id", *SERIES, "init_time")


def canonical_init_column(rows: DataFrame) -> DataFrame:
    """Coalesce the available ``INIT_COLUMNS`` into ``init_time`` and drop the originals."""
    init_columns = [name for name in INIT_COLUMNS if name in rows.columns]
    if not init_columns:
        raise ValueError(
            f"expected one of the columns {INIT_COLUMNS}, found {rows.columns}"
        )
    return rows.withColumn("init_time", coalesce(*init_columns)).drop(*init_columns)


def derive_horizon_mins(raw_cells: DataFrame) -> DataFrame:
    """Replace the target time of raw cells with ``horizon_mins``, so that runs can be aligned."""
    return (
        canonical_init_column(raw_cells)
        .withColumn("horizon_mins", horizon_mins("init_time", "target_datetime_utc"))
        .drop("target_datetime_utc")
    )


def select_region_quantiles(
    cube: DataFrame,
    gsp_ids: Sequence[int] | None = (NATIONAL_GSP_ID,),
    quantiles: Sequence[str] = QUANTILES,
) -> DataFrame:
    """Filter the cube to the given regions and quantiles. ``gsp_ids=None`` keeps all regions."""
    if gsp_ids is not None:
        cube = cube.filter(col("gsp_id").isin(*gsp_ids))
    return cube.filter(
        col("output_label").isin(*[OUTPUT_LABELS[name] for name in quantiles])
    )


def stack_cells(cube: DataFrame) -> DataFrame:
    """Convert cube cells to stacked forecasts with ``quantile_name`` and ``value`` columns."""
    cases = [
        when(col("output_label") == label, name)
        for name, label in OUTPUT_LABELS.items()
    ]
    return (
        cube.withColumn("quantile_name", coalesce(*cases))
        .withColumnRenamed("hindcast", "value")
        .drop("output_label")
    )


def cube_to_forecasts(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot cube cells to forecast rows. Reruns only fill values missing from earlier files."""
    return pivot_quantiles(stack_cells(cube), keys, order="file_id")


def central_cells(cube: DataFrame) -> DataFrame:
    """Return the non-null central forecast cells for all regions."""
    central = select_region_quantiles(cube, gsp_ids=None, quantiles=["pred"])
    return central.filter(col("hindcast").isNotNull())


def central_forecasts(cube: DataFrame) -> DataFrame:
    """Return one central forecast (``pred``) per region, run and horizon, with its ``target``."""
    return (
        central_cells(cube)
        .groupBy(*SERIES, "gsp_id", "init_time", "horizon_mins")
        .agg(min_by("hindcast", "file_id").alias("pred"))
        .withColumn("target", add_minutes("init_time", "horizon_mins"))
    )


def settle_cells(cube: DataFrame, *, partitioned: bool = False) -> DataFrame:
    """Deduplicate cells, keeping the non-null value from the earliest file.

    If no file has a value, both ``hindcast`` and ``file_id`` are null. Deduplicating incrementally
    gives the same result as a single pass. Cells are repartitioned by run and region, as similar
    rows compress well in the shuffle. Set ``partitioned`` to skip this if the cube is already
    partitioned by a subset of its coordinates.
    """
    if not partitioned:
        cube = repartition_by_row_count(cube, *SERIES, "init_time", "gsp_id")
    source_file = when(col("hindcast").isNotNull(), col("file_id"))
    coordinates = [name for name in cube.columns if name not in ("file_id", "hindcast")]
    return cube.groupBy(*coordinates).agg(
        F.min(source_file).alias("file_id"),
        min_by("hindcast", source_file).alias("hindcast"),
    )


def _slab_error_reason() -> Column:
    horizon_count = array_size("horizon_mins")
    value_count = array_size("hindcast")
    return (
        when(col("init_time").isNull(), "no init time")
        .when(~is_valid_utf8(col("output_label").cast("string")), "label is not UTF-8")
        .when(horizon_count.isNull() | value_count.isNull(), "a list is null")
        .when(horizon_count != value_count, "lists differ in length")
        .when(horizon_count == 0, "lists are empty")
    )


def split_valid_slabs(slabs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid slabs (with ``init_time`` and string labels) and invalid ones (with ``reason``)."""
    validated = canonical_init_column(slabs).withColumn("reason", _slab_error_reason())
    valid_slabs = validated.filter(col("reason").isNull()).drop("reason")
    return (
        valid_slabs.withColumn("output_label", col("output_label").cast("string")),
        validated.filter(col("reason").isNotNull()),
    )


def flatten_cube(slabs: DataFrame) -> DataFrame:
    """Explode the parallel ``horizon_mins`` and ``hindcast`` arrays, one row per ``position_no``."""
    columns = [name for name in slabs.columns if name != "horizon_mins"]
    cells = slabs.select(
        *columns, posexplode("horizon_mins").alias("position_no", "horizon_mins")
    )
    return cells.withColumn("hindcast", nan_to_null(get("hindcast", "position_no")))


def cell_totals(cube: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute the ``cells`` and ``missing_cells`` counts and the ``hindcast_sum`` per group."""
    return cube.groupBy(*keys).agg(
        count("*").alias("cells"),
        count_if(col("hindcast").isNull()).alias("missing_cells"),
        F.sum("hindcast").alias("hindcast_sum"),
        *extra_aggs,
    )


def summarise_cube(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise the cell, run and region counts and the horizon range of each group."""
    slab_keys = dict.fromkeys([*keys, "init_time", "gsp_id"])
    slab_totals = cell_totals(
        cube,
        list(slab_keys),
        F.min("horizon_mins").alias("near"),
        F.max("horizon_mins").alias("far"),
    )
    return slab_totals.groupBy(*keys).agg(
        F.sum("cells").alias("cells"),
        F.sum("missing_cells").alias("missing_cells"),
        count_distinct("init_time").alias("inits"),
        F.max("init_time").alias("last_init"),
        count_distinct("gsp_id").alias("regions"),
        F.min("near").alias("min_horizon_mins"),
        F.max("far").alias("max_horizon_mins"),
        F.sum("hindcast_sum").alias("hindcast_sum"),
    )


def slab_counts(cube: DataFrame) -> DataFrame:
    """Count distinct ``cells``, ``missing_cells`` and ``repeated_rows`` by file, region and label.

    Bitmaps give exact counts without shuffling individual cells: horizons half an hour apart each
    set one bit in a shared 64-bit word. The result has one row per slab and bitmap word.
    """
    horizon = col("horizon_mins")
    step = floor(horizon / PERIOD_MINS)
    bitmap_keys = [
        floor(step / 64).alias("word"),
        pmod(horizon, PERIOD_MINS).alias("phase"),
    ]
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(step, 64).cast("int"))
    missing_bit = when(col("hindcast").isNull(), bit).otherwise(0)
    return (
        cube.groupBy(*RUN_FILE_KEYS, "gsp_id", "output_label", *bitmap_keys)
        .agg(
            bit_count(bit_or(bit)).alias("cells"),
            bit_count(bit_or(missing_bit)).alias("missing_cells"),
            (count("*") - bit_count(bit_or(bit))).alias("repeated_rows"),
        )
        .drop("word", "phase")
    )


def file_completeness(cube: DataFrame) -> DataFrame:
    """Check each run file's cell count against its regions x its labels x its model's horizons."""
    counts = ["cells", "repeated_rows", "missing_cells"]
    slabs = (count_distinct("gsp_id") * count_distinct("output_label")).alias("slabs")
    files = (
        slab_counts(cube)
        .groupBy(*RUN_FILE_KEYS)
        .agg(*[F.sum(c).alias(c) for c in counts], slabs)
    )
    horizon_counts = cube.groupBy(*SERIES).agg(
        count_distinct("horizon_mins").alias("horizons")
    )
    expected_cells = col("slabs") * col("horizons")
    return files.join(horizon_counts, list(SERIES)).select(
        *RUN_FILE_KEYS,
        *counts,
        expected_cells.alias("expected_cells"),
        ((col("cells") == expected_cells) & (col("missing_cells") == 0)).alias(
            "is_complete"
        ),
    )


def estimate_coverage(raw_cells: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct runs, target times and cells per region using HyperLogLog.

    Only sketches are shuffled. At 14 bits their standard error is 0.8 percent.
    """

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), precision_bits))

    run_keys = (*SERIES, "init_time_utc")
    return raw_cells.groupBy("gsp_id").agg(
        count("*").alias("row_count"),
        approx_distinct(*run_keys).alias("approx_runs"),
        approx_distinct("target_datetime_utc").alias("approx_targets"),
        approx_distinct(*run_keys, "target_datetime_utc", "output_label").alias(
            "approx_cells"
        ),
    )


def revision_summary(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise the size and direction reversals of run-to-run revisions for the same target.

    Each window partition holds the runs that forecast one target, so at most one row per horizon.
    """
    target_window = Window.partitionBy(*keys, "target").orderBy("init_time")
    sign_product = signum("change") * signum(lag("change").over(target_window))
    return (
        forecasts.withColumn("change", col("pred") - lag("pred").over(target_window))
        .withColumn("turn", sign_product)
        .filter(col("change").isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("revisions"),
            avg(F.abs("change")).alias("mean_abs_change_mw"),
            F.max(F.abs("change")).alias("max_abs_change_mw"),
            count_if(col("turn") < 0).alias("reversals"),
        )
    )
