"""Job reports, written alongside results as JSON Lines that persist after the application exits."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jobloom.sources.commits import CommitLog
from jobloom.sources.formats import read_rows, write_rows
from jobloom.sources.storage import get_shared_folder

log = logging.getLogger(__name__)


class ReportStore:
    """Stores each report as `NAME/commit=N`, by default under `reports` in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or f"{get_shared_folder(spark)}/reports")

    def write(self, name: str, df: DataFrame) -> None:
        """Commit a new version of the named report, keeping earlier versions."""
        with CommitLog(self.spark, f"{self.folder}/{name}").writing() as folder:
            write_rows(df, folder, "jsonl")
        log.info("Wrote the %s report to %s", name, folder)

    def read(self, name: str, schema: str) -> DataFrame:
        """Return the latest version of the named report, or an empty DataFrame if none exists."""
        latest_commit = CommitLog(self.spark, f"{self.folder}/{name}").latest()
        return read_rows(
            self.spark, [latest_commit] if latest_commit else [], "jsonl", schema
        )
