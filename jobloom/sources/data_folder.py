"""Folder layout for the state of the ingest and merge jobs."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.sources.checkpoint_files import CheckpointFiles
from jobloom.sources.commits import CommitLog
from jobloom.sources.cursor_store import CursorStore
from jobloom.sources.datasets import RecordDataset
from jobloom.sources.parsed_pages import ParsedPages
from jobloom.sources.reports import ReportStore
from jobloom.sources.shards import ShardStore
from jobloom.sources.storage import create_scratch_folder


class DataFolder:
    """Parsed pages, shards, cursors, the canonical dataset and reports under one shared path.

    Folders written by single-machine collectors need no migration. Their `jobs.jsonl`, `jobs.csv`
    and `shards/jobs.*.jsonl` are read-only, and the files in `checkpoints` change only when cursors
    are exported back to the collectors. `report_dir` overrides the default report location.
    """

    def __init__(self, spark: SparkSession, path: str, report_dir: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.shards = ShardStore(spark, f"{self.path}/shards")
        self.search_pages = ParsedPages.of_searches(spark, f"{self.path}/parsed")
        self.detail_pages = ParsedPages.of_details(spark, f"{self.path}/parsed")
        self.checkpoints = CheckpointFiles(spark, f"{self.path}/checkpoints")
        self.cursors = CursorStore(spark, f"{self.path}/cursors", self.checkpoints)
        self.canonical = self.dataset("canonical", inherited=f"{self.path}/jobs")
        self.reports = ReportStore(spark, report_dir or f"{self.path}/reports")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "DataFolder":
        """Create an empty temporary data folder that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "data"))

    def dataset(self, name: str, inherited: str | None = None) -> RecordDataset:
        """Return the dataset stored in `NAME/jsonl` and `NAME/csv`."""
        folder = f"{self.path}/{name}"
        return RecordDataset(self.spark, f"{folder}/jsonl", f"{folder}/csv", inherited)

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a new version of the Parquet table `tables/NAME`, and read it back."""
        with CommitLog(self.spark, f"{self.path}/tables/{name}").writing() as folder:
            df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)
