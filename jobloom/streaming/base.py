"""Shared streaming infrastructure: file sources, checkpoint recovery and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from jobloom.schemas import TABLE_SCHEMAS
from jobloom.session import STATE_SETTINGS, defaults
from jobloom.sources.storage import scratch_table
from jobloom.streaming.output import StoredTable, StreamOutput


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using a schema from `TABLE_SCHEMAS`.

    Each micro-batch reads all pending files unless limited by `max_files_per_batch`. No job drops
    rows in either case.
    """
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    reader = spark.readStream.options(**options).schema(TABLE_SCHEMAS[table_name])
    return reader.parquet(str(folder), recursiveFileLookup=True)


def with_batch_time(rows: DataFrame) -> DataFrame:
    """Add a `_batch` timestamp that is constant within a micro-batch and stable across replays."""
    return rows.withColumn("_batch", current_timestamp())


def is_first_batch() -> Column:
    """Return an aggregate that is true if the key is new in this batch. Requires 'update' mode."""
    return F.min("_batch") == F.max("_batch")


def deduplicate_stream(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate a stream, emitting each key in its first batch only. Requires 'update' mode.

    Partial aggregation reduces a hot key to one row per task before the shuffle, whereas
    `dropDuplicates` would send all of its rows to a single task.
    """
    grouped = with_batch_time(rows).groupBy(*keys)
    return (
        grouped.agg(is_first_batch().alias("_first"), *aggregates)
        .filter("_first")
        .drop("_first")
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output under one shared `path`.

    Restarting a job on the same path resumes from its checkpoint. Output is keyed by batch ID, so
    a batch that Spark replays after a failure isn't written twice.
    """

    tables: ClassVar[dict[str, StoredTable]] = {}
    output_mode = "append"
    # Whether `store` reads its batch more than once. If so, it is materialized to avoid recomputing.
    reuses_batch = True

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.output = StreamOutput(spark, f"{self.path}/output", self.tables)

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query. Keyword arguments such as `availableNow=True` set the trigger."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/progress")
            .foreachBatch(self._store_once)
        )
        # A streaming query snapshots the session config when it starts.
        with defaults(self.spark, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch of `transform`. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result."""

    def compact(self) -> None:
        """Compact the small per-batch outputs into one. Call only while the job is stopped."""
        self.output.compact()

    def query_id(self) -> str:
        """Return the query ID, which is stable across checkpoint restarts. Call within `store`."""
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        head = self.output.head()
        if head.query_id not in (None, self.query_id()):
            raise ValueError(
                f"{self.path} has lost the progress that belongs to its output."
            )
        if batch_id <= head.batch_id:
            # A replayed batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        if self.reuses_batch:
            # Reading the batch back through the job's session also provides accurate size
            # statistics and adaptive query execution, which a stateful query's session disables.
            with scratch_table(self.spark, batch_df) as materialized_df:
                self.store(materialized_df, batch_id)
        else:
            self.store(batch_df, batch_id)
        self.output.advance(batch_id=batch_id, query_id=self.query_id())
