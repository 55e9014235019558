"""Tables derived incrementally from a growing set of source files, each processed only once."""

import json
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobloom.session import batched_listing
from jobloom.sources.commits import CommitLog, name_of
from jobloom.sources.formats import file_id, file_path, read_rows, write_rows
from jobloom.sources.storage import (
    hadoop_path,
    literal_path,
    allocate_folder_path,
    read_pointer,
    write_pointer,
)
from jobloom.sources.tables import empty_table

_FILES_SCHEMA = "path string, file_id bigint"
_MANIFEST_SCHEMA = pa.schema({"path": pa.string(), "file_id": pa.int64()})


class SourceFile(NamedTuple):
    """A source file's path and the `file_id` that identifies its version."""

    path: str
    file_id: int


def list_files(spark: SparkSession, paths: Sequence[str], **options: bool) -> DataFrame:
    """List files recursively with their `_metadata`. Files are opened only to read `content`."""
    reader = spark.read.format("binaryFile").options(**options)
    with batched_listing(spark):
        return reader.load(list(paths), recursiveFileLookup=True)


def list_source_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the `path` and `file_id` of every file at or under `paths`."""
    if not paths:
        return empty_table(spark, _FILES_SCHEMA)
    return list_files(spark, paths).select(file_path().alias("path"), file_id())


def get_read_paths(files: Sequence[SourceFile]) -> list[str]:
    """Return glob-escaped paths so that a reader loads exactly these files."""
    return [literal_path(file.path) for file in files]


class DerivedTable:
    """An append-only Parquet table in which each commit also records its source files.

    Rows and source file records are committed atomically, so after a crash a file is either fully
    processed or unprocessed. After compaction, the `_COMPACTED` manifest lists the segments that
    replace all commits up to and including `through`.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.commits = CommitLog(spark, folder)
        self._manifest = f"{folder}/_COMPACTED"

    def folders(self) -> list[str]:
        """Return the paths of the compacted segments and any later commits."""
        segments, commits = self._contents()
        return [*(f"{self.commits.root}/{name}" for name in segments), *commits]

    def unread(self, paths: Sequence[str]) -> list[SourceFile]:
        """Collect new or modified files under `paths` to the driver, which lists them anyway."""
        current_files = list_source_files(self.spark, paths)
        processed_files = self._files_behind(self.folders())
        new_files = current_files.join(processed_files, "file_id", "left_anti")
        return [SourceFile(row.path, row.file_id) for row in new_files.collect()]

    def add(self, df: DataFrame, files: Sequence[SourceFile] = ()) -> DataFrame:
        """Commit `df` with its list of source files, then read the committed rows back."""
        with self.commits.writing() as commit:
            df.write.parquet(f"{commit}/rows")
            manifest = pa.Table.from_pylist(
                [file._asdict() for file in files], _MANIFEST_SCHEMA
            )
            write_rows(
                self.spark.createDataFrame(manifest).coalesce(1),
                f"{commit}/files",
                "jsonl",
            )
        return self.read([f"{commit}/rows"])

    def compact(self, sort_cols: Sequence[str]) -> list[str]:
        """Merge the commits since the last compaction into one segment, sorted by `sort_cols`.

        Each row is rewritten only once over the table's lifetime. Concurrent appends are safe.
        Returns the superseded commits, which are not deleted because a stream may be reading them.
        """
        segments, commits = self._contents()
        if len(commits) < 2:
            return []
        segment = allocate_folder_path(f"{self.commits.root}/segment-", unique_digits=8)
        df = self.read([f"{commit}/rows" for commit in commits])
        df.orderBy(*sort_cols).write.parquet(f"{segment}/rows")
        write_rows(
            self._files_behind(commits).hint("rebalance"), f"{segment}/files", "jsonl"
        )
        manifest = {
            "through": name_of(commits[-1]),
            "segments": [*segments, name_of(segment)],
        }
        write_pointer(self.spark, self._manifest, json.dumps(manifest))
        return commits

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only its data files at `paths`."""
        if paths is None:
            paths = [f"{folder}/rows" for folder in self.folders()]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_stream(self) -> DataFrame:
        """Stream all existing and future rows. Compacted or rewritten rows are delivered twice."""
        file_system, root = hadoop_path(self.spark, self.commits.root)
        file_system.mkdirs(root)
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.commits.root, pathGlobFilter="*.parquet")

    def _contents(self) -> tuple[list[str], list[str]]:
        manifest = json.loads(read_pointer(self.spark, self._manifest) or "{}")
        return manifest.get("segments", []), self.commits.published(
            manifest.get("through", "")
        )

    def _files_behind(self, folders: Sequence[str]) -> DataFrame:
        return read_rows(
            self.spark,
            [f"{folder}/files" for folder in folders],
            "jsonl",
            _FILES_SCHEMA,
        )
