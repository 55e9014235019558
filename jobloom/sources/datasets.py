"""Versioned datasets of job records, published as sorted JSONL and CSV copies."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit

from jobloom.operators.counting import RowCounter
from jobloom.operators.keyed import lookup_join
from jobloom.operators.numbering import number_by_position, sort_and_checkpoint
from jobloom.operators.records import CANONICAL, CANONICAL_ORDER
from jobloom.operators.splice import merge_sorted
from jobloom.schemas import RECORD_SCHEMA, RECORD_FIELDS
from jobloom.sources.commits import CommitLog
from jobloom.sources.formats import (
    for_each_format,
    read_lines,
    read_rows,
    with_file_position,
    write_rows,
)
from jobloom.sources.storage import (
    checkpoint,
    create_marker,
    draft_folder,
    is_file,
    matching_paths,
    rename_if_absent,
    read_pointer,
    write_pointer,
)
from jobloom.sources.tables import empty_table

# Single-line file in each copy's root that holds the folder name of the current version.
POINTER_FILE = "_CURRENT"

# Marker file indicating that a version is non-empty and its part files are in canonical order.
_SORTED = "_SORTED"


@dataclass(frozen=True)
class StagedVersion:
    """A dataset version that is fully written but not yet visible to readers.

    `rows` holds the sorted rows, including their position and any columns outside the record schema.
    """

    rows: DataFrame
    count: int
    folders: dict[CommitLog, str]

    @property
    def paths(self) -> list[str]:
        """The output folders of both copies: CSV first, then JSONL."""
        return list(self.folders.values())

    def publish(self) -> None:
        """Make this the current version for readers."""
        for commit_log, folder in self.folders.items():
            _update_current_pointer(commit_log, folder)


class RecordDataset:
    """A dataset versioned as full snapshots. Earlier versions remain readable in their folders.

    Any tool can locate a copy's current version through its `POINTER_FILE`. Until the first version
    is published, reads fall back to the plain file `inherited.FORMAT`.
    """

    def __init__(
        self,
        spark: SparkSession,
        jsonl_path: str,
        csv_path: str,
        inherited: str | None = None,
    ):
        if jsonl_path == csv_path:
            raise ValueError("The JSON-lines and CSV copies need different paths.")
        self.spark = spark
        self.inherited = inherited
        # Jobs read the JSONL copy, so publish it last to ensure the CSV copy never lags behind.
        self.copies = {
            "csv": CommitLog(spark, csv_path),
            "jsonl": CommitLog(spark, jsonl_path),
        }

    def redirected(
        self, jsonl_path: str | None, csv_path: str | None
    ) -> "RecordDataset":
        """Return a dataset at the given paths, each defaulting to this dataset's path."""
        jsonl_root = self.copies["jsonl"].root
        csv_root = self.copies["csv"].root
        return RecordDataset(self.spark, jsonl_path or jsonl_root, csv_path or csv_root)

    def stage(self, records: DataFrame) -> StagedVersion:
        """Sort records once and write both copies, leaving the current version in place."""
        return self._stage(
            sort_and_checkpoint(records, CANONICAL_ORDER), _write_partitions
        )

    def stage_additions(
        self, base: "RecordDataset", new_records: DataFrame
    ) -> StagedVersion:
        """Stage the current version of `base` plus a few new records. Requires `base.is_sorted()`.

        New records are merged into the key ranges of the existing part files, so `base` is not
        shuffled. `new_records` must have a `source` column and be small enough to broadcast.
        """
        existing = with_file_position(base.read()).withColumn("source", lit(CANONICAL))
        return self._stage(
            merge_sorted(checkpoint(existing), new_records, CANONICAL_ORDER),
            _write_blocks,
        )

    def is_sorted(self) -> bool:
        """Return whether the current version is non-empty and was written in sorted order."""
        folder = self.current_folder()
        return folder is not None and is_file(self.spark, f"{folder}/{_SORTED}")

    def replace(self, records: DataFrame) -> DataFrame:
        """Publish and return `records`, which may be derived from the current version."""
        version = self.stage(records)
        version.publish()
        return version.rows.select(*records.columns)

    def adopt(self, records: DataFrame) -> None:
        """Initialize from records with unique URLs, writing only the JSONL copy that jobs read."""
        folder = self.copies["jsonl"].begin()
        write_rows(records.select(*RECORD_FIELDS), folder, "jsonl")
        _update_current_pointer(self.copies["jsonl"], folder)

    def current_folder(self, file_format: str = "jsonl") -> str | None:
        """Return the folder of the current published version, if any."""
        commit_log = self.copies[file_format]
        if name := read_pointer(self.spark, f"{commit_log.root}/{POINTER_FILE}"):
            return f"{commit_log.root}/{name}"
        return commit_log.latest()

    def exists(self) -> bool:
        """Return whether there is a version to read."""
        return bool(self._current("jsonl"))

    def read(self, file_format: str = "jsonl") -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none."""
        return read_rows(
            self.spark, self._current(file_format), file_format, RECORD_SCHEMA
        )

    def read_ranked(self, file_format: str = "jsonl") -> DataFrame:
        """Read the current records with a 1-based `sort_rank` reflecting their stored order."""
        if not self._current(file_format):
            return empty_table(self.spark, f"sort_rank bigint, {RECORD_SCHEMA}")
        rows = checkpoint(with_file_position(self.read(file_format)))
        return number_by_position(rows, "sort_rank").select("sort_rank", *RECORD_FIELDS)

    def read_with_first_version(self) -> DataFrame:
        """Read the current records with the 0-based `first_version` in which each URL appeared."""
        urls = empty_table(self.spark, "job_url string, version int")
        for version, folder in enumerate(self.copies["jsonl"].published()):
            version_urls = read_rows(self.spark, [folder], "jsonl", "job_url string")
            urls = urls.unionByName(version_urls.withColumn("version", lit(version)))
        first_versions = urls.groupBy("job_url").agg(
            F.min("version").alias("first_version")
        )
        return lookup_join(self.read(), first_versions, ["job_url"]).select(
            "first_version", *RECORD_FIELDS
        )

    def lines(self) -> DataFrame:
        """Read the current version's raw JSON lines, with the schema of `ShardStore.lines_by_file`."""
        return read_lines(self.spark, self._current("jsonl"), source=lit(CANONICAL))

    def _stage(self, rows: DataFrame, write_copy: Callable) -> StagedVersion:
        folders = {
            commit_log: commit_log.begin() for commit_log in self.copies.values()
        }
        counter = RowCounter()

        def write_format(file_format: str) -> None:
            output_rows = counter.watch(rows) if file_format == "jsonl" else rows
            write_copy(output_rows, folders[self.copies[file_format]], file_format)

        for_each_format(self.spark, write_format)
        if counter["rows"]:
            create_marker(self.spark, f"{folders[self.copies['jsonl']]}/{_SORTED}")
        return StagedVersion(rows, counter["rows"], folders)

    def _current(self, file_format: str) -> list[str]:
        if folder := self.current_folder(file_format):
            return [folder]
        fallback_file = f"{self.inherited}.{file_format}"
        return (
            [fallback_file]
            if self.inherited and is_file(self.spark, fallback_file)
            else []
        )


def _write_partitions(rows: DataFrame, folder: str, file_format: str) -> None:
    write_rows(rows.select(*RECORD_FIELDS), folder, file_format)


def _write_blocks(rows: DataFrame, folder: str, file_format: str) -> None:
    """Write rows by block, numbering the files afterwards since tasks get blocks in any order."""
    spark = rows.sparkSession
    block_fields = ("_block.name_length", "_block.name", "_block.start")
    with_block_key = rows.withColumn(
        "block", format_string("%04d%s%020d", *block_fields)
    )
    sorted_rows = with_block_key.sortWithinPartitions("block", "_row").select(
        "block", *RECORD_FIELDS
    )
    with draft_folder(spark, folder) as staging_dir:
        write_rows(sorted_rows, staging_dir, file_format, ["block"])
        for index, part_file in enumerate(
            matching_paths(spark, f"{staging_dir}/block=*/part-*")
        ):
            rename_if_absent(
                spark,
                part_file,
                f"{folder}/part-{index:08d}.{part_file.rpartition('.')[2]}",
            )


def _update_current_pointer(commit_log: CommitLog, folder: str) -> None:
    commit_log.publish(folder)
    write_pointer(
        commit_log.spark, f"{commit_log.root}/{POINTER_FILE}", folder.rpartition("/")[2]
    )
