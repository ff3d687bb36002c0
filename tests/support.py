"""Helpers for building small tables and comparing results."""

import csv
import gzip
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.schemas import INPUT_TABLES

NAN = float("nan")


def sample_data_dir(scale: str = "sf0.01") -> str:
    """Return the directory of the generated dataset for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(minutes: int = 0, day: str = "2022-03-01") -> datetime:
    """Return the timestamp ``minutes`` after the start of ``day``."""
    return datetime.fromisoformat(day) + timedelta(minutes=minutes)


def write_tables(directory: Path, **tables: list[tuple]) -> str:
    """Write rows as Parquet input tables and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(INPUT_TABLES[name], rows), directory / f"{name}.parquet"
        )
    return str(directory)


def arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def forecasts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of central forecasts from (init time, horizon, value) rows."""
    return make_df(
        spark, "init_time timestamp_ntz, horizon_mins int, pred double", rows
    )


def reading_row(
    time: datetime, generation: float | None = 1.0, region: int = 0, **overrides
) -> tuple:
    """Build a raw reading row; ``capacity``, ``installed`` and ``updated`` can be overridden."""
    fields = {"capacity": 100.0, "installed": 1000.0, "updated": time} | overrides
    return (region, time, generation, *fields.values())


def delivered(
    model: str, created_at: datetime, horizon: int, value: float | None, batch: int = 1
) -> tuple:
    """Build a delivery row for backtest 1 with a capacity of 100 and no percentiles."""
    end = created_at + timedelta(minutes=horizon)
    start = end - timedelta(minutes=30)
    return (1, model, batch, created_at, start, end, 100.0, None, None, value)


def cell(
    file_id: int,
    model: str,
    init_time: datetime,
    horizon: int,
    value: float | None,
    region: int = 0,
) -> tuple:
    """Build a raw ``run_cells`` row for the central forecast in backtest 1."""
    target_time = init_time + timedelta(minutes=horizon)
    return (file_id, 1, model, init_time, target_time, region, "forecast_mw", value)


def run_row(
    run_id: int, model: str, init_time: datetime, horizon: int, value: float | None
) -> tuple:
    """Build a ``model_forecasts`` row for backtest 1 with only the central forecast."""
    return (run_id, 1, model, init_time, horizon, value, None, None)


def make_wide_lines(model: str, *lines: str) -> list[tuple]:
    """Build one row per line of a wide-format file in backtest 1."""
    return [(1, model, line_no, text) for line_no, text in enumerate(lines)]


def run_sql(input_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a directory."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    rows = (table.select(*columns) if columns else table).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def read_csv_rows(directory: Path) -> list[list[str]]:
    """Read all CSV part files under a directory in path order, including the header only once."""
    rows: list[list[str]] = []
    for part in sorted(directory.rglob("part-*.csv*")):
        with (gzip.open if part.suffix == ".gz" else open)(part, "rt") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert not rows or header == rows[0]
        rows += data_rows if rows else [header, *data_rows]
    return rows


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the mtime of each non-hidden file under a directory, keyed by relative path."""
    files = (path for path in directory.rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def fail(*_: object) -> None:
    """Raise ``OSError`` to simulate a failure in any job step."""
    raise OSError("made-up failure")


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = {
        name: table[name]
        for name in table.column_names
        if table[name].type != pa.float64()
    }
    rounded_cols = {
        name: pc.round(table[name], 8)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-8, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def plan_of(table: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    return table.sparkSession._jvm.PythonSQLUtils.explainString(
        table._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the plan of every DataFrame that any thread writes or checkpoints inside the block."""
    plans: list[str] = []

    def with_plan_capture(action):
        def wrapper(table, *args):
            plans.append(plan_of(table))
            return action(table, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicFrame, "write", property(with_plan_capture(ClassicFrame.write.fget))
        )
        patch.setattr(
            ClassicFrame, "checkpoint", with_plan_capture(ClassicFrame.checkpoint)
        )
        yield plans
