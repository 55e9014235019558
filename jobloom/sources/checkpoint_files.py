"""Collector checkpoints: one `DEVICE_ID.json` file per device, mapping unit IDs to offsets."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    create_map,
    explode,
    from_json,
    lead,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    substr,
    to_json,
    when,
)

from jobloom.sources.formats import file_path
from jobloom.sources.storage import (
    draft_folder,
    literal_path,
    matching_paths,
    materialize,
    raw_hadoop_path,
    read_pointer,
    replace_file,
)
from jobloom.sources.tables import empty_table

MAX_DEVICE_BYTES = 200

# Spark's readers skip names that start with a dot or underscore, and fail on names with a colon.
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)[._]|:")


def checkpoint_name(device_id_col: str = "device_id") -> Column:
    """Return a device's file name, or null if its ID is not path-safe. Slashes create subfolders."""
    is_unsafe = col(device_id_col).rlike(r"\p{Cc}|(?:\A|/)\.{0,2}(?:/|\z)")
    is_within_limit = octet_length(device_id_col) <= MAX_DEVICE_BYTES
    return when(is_within_limit & ~is_unsafe, concat(device_id_col, lit(".json")))


class CheckpointFiles:
    """Reader and writer for the checkpoint files under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> DataFrame:
        """Read all entries as (`device_id`, `unit_id`, `next_start`). Corrupt files fail the job."""
        file_system, root = raw_hadoop_path(self.spark, self.folder)
        names = (
            list(_list_json_files(file_system, root))
            if file_system.exists(root)
            else []
        )
        files = empty_table(self.spark, "name string, value string")
        if visible_names := [
            name for name in names if not _HIDDEN_PATH_PATTERN.search(name)
        ]:
            prefix = file_system.makeQualified(root).toString()
            paths = [literal_path(f"{prefix}/{name}") for name in visible_names]
            scan = self.spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
            files = scan.select(substr(file_path(), lit(len(prefix) + 2)), "value")
        if hidden_names := set(names) - set(visible_names):
            hidden_files = [
                (name, read_pointer(self.spark, f"{self.folder}/{name}"))
                for name in hidden_names
            ]
            files = files.union(
                self.spark.createDataFrame(hidden_files, "name string, value string")
            )
        offsets = from_json("value", "map<string, bigint>", {"mode": "FAILFAST"})
        return files.toDF("name", "value").select(
            regexp_replace("name", r"\.json\z", "").alias("device_id"),
            explode(offsets).alias("unit_id", "next_start"),
        )

    def publish(self, cursors: DataFrame) -> DataFrame:
        """Sync the files to match `cursors` and return the devices whose file cannot be written.

        Only changed files are written, and each is replaced atomically. A device with no remaining
        cursors gets an empty JSON object. The `problem` column is 'unsafe_id', or 'path_taken' if
        one device's file path collides with another device's folder.
        """
        cursors = cursors.select("device_id", "unit_id", "next_start").distinct()
        is_safe = checkpoint_name().isNotNull()
        desired = cursors.filter(is_safe)
        existing = self.read().filter(is_safe).distinct()
        symmetric_diff = (
            desired.union(existing)
            .groupBy(*desired.columns)
            .count()
            .filter("count != 2")
        )
        changed_devices = materialize(
            symmetric_diff.select("device_id", _staging_name()).distinct()
        )

        path_conflicts = []
        with draft_folder(self.spark, self.folder) as staging_dir:
            lines = _to_json_lines(changed_devices.join(desired, "device_id", "left"))
            lines.write.options(maxRecordsPerFile=0).partitionBy("draft").text(
                staging_dir
            )
            # Rename each completed file on the driver, as Spark's own commit protocol does.
            for device_id, staging_name in changed_devices.toLocalIterator():
                target_path = f"{self.folder}/{device_id}.json"
                if self._is_taken(device_id):
                    path_conflicts.append((device_id, "path_taken"))
                else:
                    (part_file,) = matching_paths(
                        self.spark, f"{staging_dir}/draft={staging_name}/part-*"
                    )
                    replace_file(self.spark, part_file, target_path)
        unsafe_devices = cursors.filter(~is_safe).select(
            "device_id", lit("unsafe_id").alias("problem")
        )
        return unsafe_devices.distinct().union(
            self.spark.createDataFrame(path_conflicts, unsafe_devices.schema)
        )

    def _is_taken(self, device_id: str) -> bool:
        file_system, path = raw_hadoop_path(
            self.spark, f"{self.folder}/{device_id}.json"
        )
        has_conflict = file_system.isDirectory(path)
        for _ in range(device_id.count("/")):
            path = path.getParent()
            has_conflict |= file_system.isFile(path)
        return has_conflict


def _list_json_files(file_system, folder, prefix: str = "") -> Iterator[str]:
    for status in file_system.listStatus(folder):
        name = prefix + status.getPath().getName()
        if status.isDirectory():
            yield from _list_json_files(file_system, status.getPath(), f"{name}/")
        elif name.endswith(".json"):
            yield name


def _staging_name() -> Column:
    return sha2("device_id", 256).alias("draft")


def _to_json_lines(cursors: DataFrame) -> DataFrame:
    """Serialize each device's JSON object as one line per cursor, so no row has to hold it all."""
    device_window = Window.partitionBy("draft").orderBy("unit_id")
    entry = to_json(create_map("unit_id", "next_start"))
    line = concat(
        when(row_number().over(device_window) == 1, "{").otherwise(" "),
        when(col("unit_id").isNull(), "").otherwise(btrim(entry, lit("{}"))),
        when(lead("unit_id").over(device_window).isNull(), "}").otherwise(","),
    )
    lines = cursors.withColumn("line", line).sortWithinPartitions("draft", "unit_id")
    return lines.select("draft", "line")
