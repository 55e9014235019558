"""Append-only Parquet stream output, addressed by batch id so write cost doesn't grow with history.

    FOLDER/_HEAD                                       current generation and last committed batch
    FOLDER/GENERATION/TABLE/[period=P/]batch=N/part-*  rows appended by one batch

Each batch is written to a staging directory and renamed into place, which requires the same atomic
rename as Spark's streaming checkpoints. It becomes visible once the head advances to that batch.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.operators.keyed import last_per_key
from jobloom.session import run_concurrently
from jobloom.sources.commits import name_of
from jobloom.sources.storage import (
    draft_folder,
    exists,
    matching_paths,
    rename_if_absent,
    read_pointer,
    write_pointer,
)
from jobloom.sources.tables import empty_table

# Spark's batch ids start at 0, so -1 is reserved for a table's initial rows.
SEED_BATCH = -1
FIRST_GENERATION = "first"


@dataclass(frozen=True)
class StoredTable:
    """An append-only table to which each batch writes only its changes.

    `current` selects the current rows from all appended rows, which include a `batch` column. Rows
    with a `period` column are partitioned by it.
    """

    schema: str
    current: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def keyed(cls, schema: str, *key: str) -> "StoredTable":
        """Define a table with upsert semantics, keeping the latest row per key."""
        return cls(schema, lambda df: last_per_key(df, key, ["batch"]))


class JobProgress(NamedTuple):
    """A job's current generation, last committed batch and Spark query id."""

    generation: str = FIRST_GENERATION
    batch_id: int = SEED_BATCH - 1
    query_id: str | None = None


class StreamOutput:
    """Reads and writes the output `tables` of one streaming job."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: dict[str, StoredTable]
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables

    def head(self) -> JobProgress:
        """Return the stored head, or the defaults if the job has stored nothing yet."""
        return JobProgress(
            **json.loads(read_pointer(self.spark, f"{self.folder}/_HEAD") or "{}")
        )

    def advance(self, **changes: str | int) -> None:
        """Atomically update the given fields of the head."""
        head = self.head()._replace(**changes)
        write_pointer(self.spark, f"{self.folder}/_HEAD", json.dumps(head._asdict()))

    def add(self, batch_id: int, **tables: DataFrame) -> None:
        """Append a batch to the given tables. A retry keeps the output of earlier attempts."""
        self._write(self.head().generation, batch_id, tables)

    def read(self, name: str, periods: Sequence[int] | None = None) -> DataFrame:
        """Return a table's current rows. With `periods`, list and read only those partitions."""
        head, table = self.head(), self.tables[name]
        root = f"{self.folder}/{head.generation}/{name}"
        folders = (
            [root]
            if periods is None
            else [f"{root}/period={period}" for period in periods]
        )
        folders = [folder for folder in folders if exists(self.spark, folder)]
        if not folders:
            return empty_table(self.spark, table.schema)
        reader = self.spark.read.schema(f"{table.schema}, batch bigint").option(
            "basePath", root
        )
        committed = reader.parquet(*folders).filter(col("batch") <= head.batch_id)
        return table.current(committed).drop("batch")

    def compact(self) -> None:
        """Rewrite the current rows of all tables as a single batch in a new generation."""
        generation = f"compacted-{uuid.uuid4().hex[:8]}"
        self._write(
            generation, self.head().batch_id, {n: self.read(n) for n in self.tables}
        )
        self.advance(generation=generation)

    def _write(
        self, generation: str, batch_id: int, tables: dict[str, DataFrame]
    ) -> None:
        def write_table(name: str) -> None:
            df = tables[name]
            root = f"{self.folder}/{generation}/{name}"
            with draft_folder(self.spark, self.folder) as staging_dir:
                if "period" in df.columns:
                    df.hint("rebalance", "period").write.partitionBy("period").parquet(
                        staging_dir
                    )
                    partition_dirs = matching_paths(
                        self.spark, f"{staging_dir}/period=*"
                    )
                    targets = {
                        folder: f"{root}/{name_of(folder)}" for folder in partition_dirs
                    }
                else:
                    df.write.parquet(staging_dir)
                    targets = {staging_dir: root}
                for folder, target in targets.items():
                    rename_if_absent(self.spark, folder, f"{target}/batch={batch_id}")

        run_concurrently(self.spark, write_table, tables)
