"""Tables maintained by streaming queries. Each ingests batches via ``absorb`` and is always readable."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DateType

from sunledger.files import Location
from sunledger.functions.times import to_utc_date
from sunledger.operators import blend, quality
from sunledger.operators.blend import HANDOVER_WEIGHTS, Weights
from sunledger.operators.cube import settle_cells
from sunledger.operators.joins import join_summary, stack
from sunledger.operators.observations import latest_readings
from sunledger.operators.scoring import aggregate_errors, known_errors
from sunledger.schemas import (
    BACKTEST,
    CUBE,
    DAY_AHEAD,
    DOUBLE,
    INT,
    INTRADAY,
    LONG,
    QUANTILES,
    READINGS,
    SERIES,
    STRING,
    TIME,
    make_schema,
)
from sunledger.session import run_concurrently
from sunledger.shares import repartition_by_row_count
from sunledger.sources.change_table import ChangeTable
from sunledger.sources.cubes import read_cube, write_cube
from sunledger.sources.run_files import (
    EMPTY_FILE_REASON,
    QUARANTINE_SCHEMA,
    Decoder,
    ingest_run_files,
)
from sunledger.sources.tables import read_folders
from sunledger.workspace import checkpoint_summary

_SERIES_FIELDS = {"backtest_id": LONG, "model": STRING}
_SCORE_FIELDS = {"n": LONG, "mae": DOUBLE, "mbe": DOUBLE}


class LiveCube:
    """Cube deduplicated to one row per cell, keeping the value from the earliest file that has one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._cells = ChangeTable(spark, path, CUBE, settle_cells)

    def absorb(self, cells: DataFrame) -> None:
        self._cells.upsert(cells)

    def read(self) -> DataFrame:
        return self._cells.read()


class LiveRunFiles:
    """Decoded run files in ``cube/``, and damaged ones in ``quarantine.parquet``.

    Each micro-batch adds one folder to both. The one in the cube comes last and appears whole, so
    a batch that is replayed after it was stored is not decoded again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, decode: Decoder | None = None
    ) -> None:
        self._spark, self._decode = spark, decode
        self._cube = Location(spark, folder) / "cube"
        self._quarantine = Location(spark, folder) / "quarantine.parquet"
        self._cube.make_folder()
        self._quarantine.make_folder()

    def absorb(self, files: DataFrame, batch_id: int) -> None:
        cube_dir, quarantine_dir = (
            root / f"batch={batch_id}" for root in (self._cube, self._quarantine)
        )
        if cube_dir.exists():
            return
        cells, corrupt_files = ingest_run_files(files, self._decode)
        if not quarantine_dir.exists():
            with quarantine_dir.staged() as staging_dir:
                corrupt_files.write.parquet(staging_dir.uri)
        with cube_dir.staged() as staging_dir:
            write_cube(cells, staging_dir.uri)

    def set_aside_empty(self, files: DataFrame) -> None:
        """Quarantine zero-byte files, which streaming sources skip, unless already quarantined."""
        new_files = files.join(self.quarantined(), "file_path", "left_anti")
        records = new_files.withColumn("reason", lit(EMPTY_FILE_REASON)).select(
            *QUARANTINE_SCHEMA.names
        )
        records.write.mode("append").parquet((self._quarantine / "batch=-1").uri)

    def read(self) -> DataFrame:
        return read_cube(self._spark, self._cube.uri)

    def quarantined(self) -> DataFrame:
        return read_folders(self._spark, [self._quarantine.uri], QUARANTINE_SCHEMA)


class LiveReadings:
    """Readings deduplicated to the latest revision for each region and period."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._readings = ChangeTable(spark, path, READINGS, latest_readings)

    def absorb(self, readings: DataFrame) -> None:
        self._readings.upsert(readings)

    def read(self) -> DataFrame:
        return self._readings.read()


class LiveBlend:
    """Blended forecasts, stored with both inputs so that either can arrive late or be updated."""

    def __init__(
        self, spark: SparkSession, path: str, weights: Weights = HANDOVER_WEIGHTS
    ) -> None:
        schema = make_schema(
            backtest_id=LONG,
            init_time=TIME,
            horizon_mins=INT,
            **{f"{side}_run_id": LONG for side in blend.SIDES},
            **{f"{side}_{name}": DOUBLE for side in blend.SIDES for name in QUANTILES},
            **dict.fromkeys(QUANTILES, DOUBLE),
        )
        self._rows = ChangeTable(spark, path, schema, self._settle)
        self._weight = blend.scheduled_weight(weights)

    def absorb(self, forecasts: DataFrame) -> None:
        self._rows.upsert(blend.to_side_columns(forecasts, DAY_AHEAD, INTRADAY))

    def _settle(self, df: DataFrame) -> DataFrame:
        blended_columns = {
            name: blend.blended_value(name, self._weight) for name in QUANTILES
        }
        return blend.deduplicate_sides(df, BACKTEST).withColumns(blended_columns)

    def read(self) -> DataFrame:
        """Return rows that have a day-ahead forecast; intraday-only rows remain pending."""
        has_intraday = blend.has_row("overlay").alias("has_intraday")
        with_day_ahead = self._rows.read().filter(blend.has_row("base"))
        return with_day_ahead.select(
            *BACKTEST, "init_time", "horizon_mins", *QUANTILES, has_intraday
        )


class LiveScores:
    """Error metrics by horizon, upserted from the running aggregates of updated groups."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = make_schema(**_SERIES_FIELDS, horizon_mins=INT, **_SCORE_FIELDS)
        self._scores = ChangeTable(spark, path, schema, self._newest)

    def absorb(self, scores: DataFrame) -> None:
        self._scores.upsert(scores)

    @staticmethod
    def _newest(scores: DataFrame) -> DataFrame:
        """Return the latest row per group. Counts only increase, so it has the highest ``n``."""
        latest_values = [max_by(name, "n").alias(name) for name in _SCORE_FIELDS]
        return scores.groupBy(*SERIES, "horizon_mins").agg(*latest_values)

    def read(self) -> DataFrame:
        return self._scores.read()


class LiveGaps:
    """Tracks received runs as contiguous intervals to detect the gaps between them.

    Intervals can be merged in any order, so each batch writes its own without reading earlier ones.
    State size grows with the number of gaps and weeks in a series, not with the number of runs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = make_schema(**_SERIES_FIELDS, init_time=TIME, last_init_time=TIME)
        merge_intervals = partial(quality.unbroken_stretches, keys=SERIES)
        self._stretches = ChangeTable(spark, path, schema, merge_intervals)

    def absorb(self, inits: DataFrame) -> None:
        self._stretches.upsert(inits.withColumn("last_init_time", col("init_time")))

    def read(self) -> DataFrame:
        """Return the gaps where runs are still missing."""
        return quality.missing_runs(
            quality.gaps_between_intervals(self._stretches.read(), SERIES)
        )


class LiveDailyErrors:
    """Daily regional scores. Each batch reads and rescores only the affected dates.

    A batch contains both central forecasts (non-null ``file_id``) and readings (null ``file_id``).
    Both identify their period by ``datetime_gmt``. All model scores for a region and date are stored
    in one row, so an upsert also removes models that no longer have any error values.
    """

    _DAY = ("gsp_id", "target_date")

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_fields = {"gsp_id": LONG, "datetime_gmt": TIME}
        forecast_schema = make_schema(
            **_SERIES_FIELDS,
            init_time=TIME,
            **key_fields,
            file_id=LONG,
            hindcast=DOUBLE,
        )
        reading_schema = make_schema(
            **key_fields, generation_mw=DOUBLE, updated_gmt=TIME
        )
        models_type = ArrayType(make_schema(model=STRING, **_SCORE_FIELDS))
        score_schema = make_schema(
            gsp_id=LONG, target_date=DateType(), version=LONG, models=models_type
        )
        utc_date = to_utc_date("datetime_gmt")
        self._forecasts = ChangeTable(
            spark, f"{path}/forecasts", forecast_schema, self._first_files, utc_date
        )
        self._readings = ChangeTable(
            spark, f"{path}/readings", reading_schema, self._last_revisions, utc_date
        )
        self._scores = ChangeTable(spark, f"{path}/scores", score_schema, self._newest)

    def absorb(self, batch_df: DataFrame) -> None:
        is_forecast = col("file_id").isNotNull()
        affected_keys, _, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: checkpoint_summary(
                self._dated(batch_df).select(*self._DAY).distinct()
            ),
            lambda: self._forecasts.upsert(batch_df.filter(is_forecast)),
            lambda: self._readings.upsert(batch_df.filter(~is_forecast)),
        )
        model_score = when(col("model").isNotNull(), struct("model", *_SCORE_FIELDS))
        scores_by_day = stack(affected_keys, self._score(affected_keys)).groupBy(
            *self._DAY
        )
        version = lit(self._scores.updates).cast("long").alias("version")
        self._scores.upsert(
            scores_by_day.agg(version, collect_list(model_score).alias("models"))
        )

    @staticmethod
    def _dated(df: DataFrame) -> DataFrame:
        return df.withColumn("target_date", to_utc_date("datetime_gmt"))

    def _first_files(
        self, forecasts: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        partitioned_df = repartition_by_row_count(
            self._dated(forecasts), *self._DAY, row_count=row_count
        )
        return settle_cells(partitioned_df, partitioned=True)

    def _last_revisions(
        self, readings: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        partitioned_df = repartition_by_row_count(
            self._dated(readings), *self._DAY, row_count=row_count
        )
        return latest_readings(partitioned_df, self._DAY, partitioned=True)

    def _newest(self, daily_scores: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "version").alias(name) for name in ("version", "models")
        ]
        return daily_scores.groupBy(*self._DAY).agg(*latest_values)

    def _score(self, affected_keys: DataFrame) -> DataFrame:
        """Deduplicate, join and score the given (region, date) keys with one shuffle on those keys."""
        dates = [
            str(date)
            for (date,) in affected_keys.select("target_date").distinct().collect()
        ]

        def read_changes(table: ChangeTable, keys: DataFrame) -> DataFrame:
            return join_summary(
                self._dated(table.changes(dates)), keys, self._DAY, "left_semi"
            )

        forecasts = read_changes(self._forecasts, affected_keys)
        readings = read_changes(self._readings, forecasts.select(*self._DAY).distinct())
        row_count = stack(forecasts, readings).count()
        generation_by_period = map_from_entries(
            collect_list(struct("datetime_gmt", "generation_mw"))
        )
        readings_by_day = self._last_revisions(readings, row_count).groupBy(*self._DAY)
        observed = readings_by_day.agg(generation_by_period.alias("observed")).hint(
            "merge"
        )
        joined = self._first_files(forecasts, row_count).join(observed, list(self._DAY))
        errors = joined.withColumn(
            "error_mw", col("hindcast") - try_element_at("observed", "datetime_gmt")
        )
        return aggregate_errors(known_errors(errors), ["model", *self._DAY])

    def read(self) -> DataFrame:
        scores = self._scores.read().select(*self._DAY, inline("models"))
        return scores.select("model", *self._DAY, *_SCORE_FIELDS)
