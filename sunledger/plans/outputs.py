"""Output paths and writers shared by all jobs."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunledger.files import Location
from sunledger.plans.inputs import input_folders
from sunledger.session import run_concurrently
from sunledger.sources.csv_files import read_csv, scan_csv, write_csv
from sunledger.workspace import new_scratch_path, save_table

log = logging.getLogger(__name__)


class Outputs:
    """Writes each of a job's datasets to a new subfolder, never overwriting an existing one."""

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None
    ) -> None:
        if output_dir is None:
            output_dir = new_scratch_path(spark, "output")
            log.info("writing to %s", output_dir)
        else:
            output = Location(spark, str(output_dir))
            if any(
                folder.contains(output) for folder in input_folders(spark, input_dir)
            ):
                raise ValueError(
                    f"the output {output_dir} must lie outside the input {input_dir}"
                )
        self._spark = spark
        self._input_dir = input_dir
        self.folder = str(output_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the output path of the named dataset."""
        return f"{self.folder}/{name}"

    def next_attempt(self) -> "Outputs":
        """Return a new numbered subfolder for the reports of a job that may be rerun here."""
        attempts = Location(self._spark, self.path("attempts")).names()
        return Outputs(
            self._spark, self._input_dir, self.path(f"attempts/{len(attempts) + 1}")
        )

    def for_new_reports(self) -> "Outputs":
        """Return this folder if it has no reports yet, otherwise its ``next_attempt``."""
        return (
            self.next_attempt()
            if Location(self._spark, self.path("reports")).exists()
            else self
        )

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        return save_table(df, self.path(f"{name}.parquet"))

    def quarantine(self, df: DataFrame) -> DataFrame:
        """Write rejected rows to the quarantine table so they can be fixed and reloaded."""
        quarantined_df = self.table("quarantine", df)
        if not quarantined_df.isEmpty():
            log.warning("some input was set aside in quarantine.parquet")
        return quarantined_df

    def csv(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        compression: str = "none",
    ) -> DataFrame:
        """Write sorted CSV, partitioned by series, and read it back."""
        write_csv(df, self.path(name), keys, order, compression)
        return read_csv(self._spark, self.path(name), df.schema, keys)

    def export(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        compression: str = "none",
    ) -> DataFrame:
        """Write Parquet for downstream jobs and sorted CSV for users; return the Parquet table.

        Sorting for the CSV samples its input first, so the CSV is written from the saved table to
        avoid computing the DataFrame twice.
        """
        saved_df = self.table(name, df)
        write_csv(saved_df, self.path(name), keys, order, compression)
        return saved_df

    def reports(self, **tables: DataFrame) -> None:
        """Write each table as CSV under ``reports/``, concurrently since they are independent."""
        writes = [partial(self._report, name, df) for name, df in tables.items()]
        run_concurrently(self._spark, *writes)

    def findings(self, name: str, df: DataFrame, level: int = logging.WARNING) -> None:
        """Write a report of issues and log a sample row if there are any."""
        path = self._report(name, df)
        if example := scan_csv(self._spark, path, df.schema, multiLine=True).first():
            fields = ", ".join(
                f"{key} {value}" for key, value in example.asDict().items()
            )
            log.log(
                level,
                "%s, such as %s; see reports/%s",
                name.replace("_", " "),
                fields,
                name,
            )

    def _report(self, name: str, df: DataFrame) -> str:
        path = self.path(f"reports/{name}")
        write_csv(df, path)
        return path
