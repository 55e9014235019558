"""Append-only shards, one per writer, stored as both JSON Lines and CSV."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get_json_object,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from jobloom.functions.keys import shard_file_name, shard_id, extract_shard_id, unit_id
from jobloom.operators.counting import RowCounter
from jobloom.operators.numbering import sort_and_checkpoint
from jobloom.operators.records import parse_valid_records
from jobloom.session import run_concurrently, batched_listing
from jobloom.sources.commits import CommitLog, name_of
from jobloom.sources.derived import (
    DerivedTable,
    list_files,
    get_read_paths,
    list_source_files,
)
from jobloom.sources.formats import (
    FILE_FORMATS,
    file_id,
    file_name,
    partition_value,
    read_lines,
    read_rows,
    write_rows,
)
from jobloom.sources.storage import (
    literal_path,
    matching_paths,
    read_pointer,
    write_pointer,
)
from jobloom.sources.tables import empty_table

# The commit subfolder that indexes the listing keys in that commit, and its schema.
KEYS_DIR = "keys"
_KEYS_SCHEMA = "unit_id string, job_url string, writer string"


class ShardStore:
    """Reads and writes the shards under one folder.

    An append atomically adds `commit=N/file_format=F/file_name=jobs.SHARD_ID.F/part-*` for both
    formats. After compaction, the `_COMPACTED` manifest lists the folders that replace all commits
    up to and including `through`. Non-Spark collectors may write plain `jobs.SHARD_ID.jsonl` files
    directly to the folder, and `lines` reads those too.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.commits = CommitLog(spark, folder)
        schema = f"file_id bigint, source string, {_KEYS_SCHEMA}"
        self._found_keys = DerivedTable(spark, f"{folder}/found_keys", schema)

    def append(
        self,
        df: DataFrame,
        columns: Sequence[str],
        order: Sequence[str] | None = None,
        label: str = "",
        with_keys: bool = False,
    ) -> int:
        """Append each row's `columns` to the shard given by `shard_id` and return the row count.

        Rows are sorted by `order` if given and otherwise keep their input order. They are range
        partitioned, so a large shard is written by many tasks while a small one still gets a single
        file. Any column names and types are supported. Empty input creates no commit. For records
        with a `device_id`, `with_keys` stores their `keys` in the same commit.
        """
        sort_key = struct(*order) if order else monotonically_increasing_id()
        packed_df = df.select(
            "shard_id", sort_key.alias("place"), struct(*columns).alias("values")
        )
        counter = RowCounter()
        sorted_df = sort_and_checkpoint(packed_df, ["shard_id", "place"], counter)
        # The partition column must not collide with a data column. Readers only use its value.
        partition_col = "file_name"
        while partition_col in map(str.lower, columns):
            partition_col += "_"

        def write_output(output_type: str) -> None:
            if output_type == KEYS_DIR:
                shard_df = sorted_df.select(
                    shard_file_name("shard_id").alias("source"), "values.*"
                )
                write_keys(
                    _select_keys(shard_df.withColumnRenamed("device_id", "writer")),
                    commit,
                )
            else:
                shard_df = sorted_df.withColumn(
                    partition_col, shard_file_name("shard_id", output_type)
                )
                output_df = shard_df.sortWithinPartitions(partition_col, "_row").select(
                    partition_col, "values.*"
                )
                write_rows(
                    output_df,
                    f"{commit}/file_format={output_type}",
                    output_type,
                    [partition_col],
                )

        if counter["rows"]:
            with self.commits.writing(label) as commit:
                run_concurrently(
                    self.spark,
                    write_output,
                    (*FILE_FORMATS, KEYS_DIR) if with_keys else FILE_FORMATS,
                )
        return counter["rows"]

    def append_lines(self, lines_df: DataFrame) -> None:
        """Append raw `line_text` to the JSON Lines shard for `file_name`, ordered by `line_no`."""
        sort_cols = "file_name", "line_no"
        sorted_df = lines_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        with self.commits.writing() as commit:
            writer = sorted_df.select("file_name", "line_text").write.partitionBy(
                "file_name"
            )
            writer.text(f"{commit}/file_format=jsonl")

    def read(self, schema: str, file_format: str = "jsonl") -> DataFrame:
        """Read all appended rows with their `shard_id`."""
        folders = self.folders(file_format)
        with batched_listing(self.spark):
            df = read_rows(
                self.spark, folders, file_format, schema, recursiveFileLookup="true"
            )
        shard_col = extract_shard_id(partition_value()) if folders else lit("")
        data_cols = (df[name] for name in df.columns if name != "shard_id")
        return df.select(shard_col.alias("shard_id"), *data_cols)

    def lines(self) -> DataFrame:
        """Read every raw JSON line with its shard file name (`source`) and position."""
        return self.lines_by_file().drop("file_id")

    def files(self) -> DataFrame:
        """List the `path` and `file_id` of every JSON Lines file without opening it."""
        return list_source_files(
            self.spark, [*self._plain_files(), *self.folders("jsonl")]
        )

    def lines_by_file(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read `lines` with their `file_id`, from all `files` or only those at `paths`."""
        if paths is None:
            plain_paths = self._plain_files()
            part_paths = self.folders("jsonl")
        else:
            plain_paths = [
                literal_path(path)
                for path in paths
                if name_of(path).startswith("jobs.")
            ]
            part_paths = [
                literal_path(path)
                for path in paths
                if not name_of(path).startswith("jobs.")
            ]
        collector_df = read_lines(self.spark, plain_paths, file_name())
        return collector_df.unionByName(
            read_lines(self.spark, part_paths, partition_value())
        )

    def keys(self, device_id: str | None = None) -> DataFrame:
        """Return (`source`, `unit_id`, `job_url`, `writer`) for valid lines from the key index.

        `writer` is the line's device ID, if any. Files written without keys, such as collector
        files, are scanned once to index them and rescanned only if they change. If `device_id` is
        given, only that device's shard is included.
        """
        subdirs = self.contents()[1]
        keys_df = self.appended_keys(subdirs, get_parts_without_keys(subdirs))
        if plain_files := self._plain_files():
            keys_df = keys_df.unionByName(self._find_keys(plain_files))
        if device_id is None:
            return keys_df
        return keys_df.filter(
            col("source") == shard_file_name(shard_id(lit(device_id)))
        )

    def appended_keys(
        self, subdirs: Sequence[str], unindexed_dirs: Sequence[str]
    ) -> DataFrame:
        """Union the `keys` stored in `subdirs` with those extracted from `unindexed_dirs`.

        The keys stored by a compaction also cover the folders that it did not rewrite.
        """
        keys_df = empty_table(self.spark, f"source string, {_KEYS_SCHEMA}")
        if key_dirs := {subdir for subdir in subdirs if name_of(subdir) == KEYS_DIR}:
            reader = self.spark.read.schema(_KEYS_SCHEMA).option(
                "recursiveFileLookup", True
            )
            with batched_listing(self.spark):
                scan_df = reader.parquet(
                    *(f"{self.folder}/{subdir}" for subdir in key_dirs)
                )
            keys_df = scan_df.select(partition_value().alias("source"), "*")
        if folders := self.folders("jsonl", unindexed_dirs):
            keys_df = keys_df.unionByName(self._find_keys(folders))
        return keys_df

    def contents(self) -> tuple[str, list[str]]:
        """Return the latest commit name and the relative paths of the active folders."""
        manifest = json.loads(
            read_pointer(self.spark, f"{self.folder}/_COMPACTED") or "{}"
        )
        last_commit, subdirs = manifest.get("through", ""), manifest.get("folders", [])
        for commit in self.commits.published(after=last_commit):
            last_commit = name_of(commit)
            names = map(name_of, matching_paths(self.spark, f"{commit}/[a-z]*"))
            subdirs += [f"{last_commit}/{name}" for name in names]
        return last_commit, subdirs

    def replace_contents(self, last_commit: str, subdirs: Sequence[str]) -> None:
        """Atomically record that `subdirs` replace commits up to and including `last_commit`."""
        manifest = json.dumps({"through": last_commit, "folders": sorted(subdirs)})
        write_pointer(self.spark, f"{self.folder}/_COMPACTED", manifest)

    def folders(
        self, file_format: str, subdirs: Sequence[str] | None = None
    ) -> list[str]:
        """Return the read paths for one format, from `subdirs` or all active folders by default."""
        subdirs = self.contents()[1] if subdirs is None else subdirs
        format_dirs = (
            subdir
            for subdir in subdirs
            if subdir.split("/")[1] == f"file_format={file_format}"
        )
        return [f"{self.folder}/{literal_path(subdir)}" for subdir in format_dirs]

    def _find_keys(self, paths: Sequence[str]) -> DataFrame:
        if files := self._found_keys.unread(paths):
            # Unreadable lines are treated like invalid ones and produce no keys.
            scan_df = read_recoverable_lines(self.spark, get_read_paths(files))
            lines_df = scan_df.select(
                file_id(), source_name(), col("value").alias("line_text")
            )
            self._found_keys.add(
                extract_keys_from_lines(lines_df, "file_id").distinct(), files
            )
        current_files = list_files(self.spark, paths).select(file_id())
        return (
            self._found_keys.read()
            .join(current_files, "file_id", "left_semi")
            .drop("file_id")
        )

    def _plain_files(self) -> list[str]:
        return list(
            map(literal_path, matching_paths(self.spark, f"{self.folder}/jobs.*.jsonl"))
        )


def read_recoverable_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files as text, skipping the unreadable remainder of any corrupt file."""
    reader = spark.read.options(ignoreCorruptFiles=True, recursiveFileLookup=True)
    with batched_listing(spark):
        return reader.text(list(paths), lineSep="\n")


def source_name() -> Column:
    """Return a scanned row's shard file name as the `source` column."""
    source = when(file_name().startswith("part-"), partition_value()).otherwise(
        file_name()
    )
    return source.alias("source")


def get_parts_without_keys(subdirs: Sequence[str]) -> list[str]:
    """Return the JSON Lines folders from `ShardStore.contents` that were appended without keys."""
    indexed_commits = {
        subdir.partition("/")[0] for subdir in subdirs if name_of(subdir) == KEYS_DIR
    }
    jsonl_dirs = (
        subdir for subdir in subdirs if name_of(subdir) == "file_format=jsonl"
    )
    return [
        subdir
        for subdir in jsonl_dirs
        if subdir.partition("/")[0] not in indexed_commits
    ]


def extract_keys_from_lines(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `extra_cols` and the `ShardStore.keys` for each valid (`source`, `line_text`) row."""
    writer = get_json_object("line_text", "$.device_id")
    with_writer_df = lines_df.withColumn(
        "writer", when(col("line_text").contains("device_id"), writer)
    )
    return _select_keys(parse_valid_records(with_writer_df), *extra_cols)


def write_keys(keys_df: DataFrame, commit: str) -> None:
    """Write `ShardStore.keys` rows to a commit, partitioned by shard."""
    keys_df.write.partitionBy("source").parquet(f"{commit}/{KEYS_DIR}")


def _select_keys(records_df: DataFrame, *extra_cols: str) -> DataFrame:
    return records_df.select(
        *extra_cols, "source", unit_id().alias("unit_id"), "job_url", "writer"
    )
