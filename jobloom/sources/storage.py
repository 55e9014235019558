"""Helpers for the cluster's shared folder and for file system operations that Spark lacks."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

# Folders allocated by this process. It never deletes anything else.
_owned_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every executor can reach.

    Only a local session may do without the setting; it gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="jobloom-")
        file_system, temp_path = hadoop_path(spark, f"file:{folder}")
        file_system.deleteOnExit(temp_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that the optimizer has accurate size statistics.

    A `checkpoint` inherits its plan's size estimate, which every join in a loop would square.
    """
    folder = create_scratch_folder(rows.sparkSession, "table")
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    folder = allocate_folder_path(f"{get_shared_folder(spark)}/{prefix}-")
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as a temporary Parquet table and yield it, read through `spark`.

    Unlike a checkpoint, it is deleted when the context exits, which matters for long-running jobs.
    """
    folder = create_scratch_folder(spark, "table")
    try:
        rows.write.mode("append").parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        delete_if_owned(spark, folder)


def allocate_folder_path(prefix: str, unique_digits: int = 32) -> str:
    """Return `prefix` plus a random hex suffix, registered as owned. The caller creates it."""
    folder = f"{prefix}{uuid.uuid4().hex[:unique_digits]}"
    _owned_folders.add(folder)
    return folder


def delete_if_owned(spark: SparkSession, folder: str, subpath: str = "") -> bool:
    """Delete a folder or its `subpath` if this process allocated it with `allocate_folder_path`.

    Returns whether the folder was owned.
    """
    if folder not in _owned_folders:
        return False
    file_system, path = hadoop_path(spark, f"{folder}/{subpath}")
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)
    if not subpath:
        _owned_folders.remove(folder)
    return True


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden staging folder for files to be moved into place, and delete it on exit."""
    folder = allocate_folder_path(f"{parent}/_draft-")
    try:
        yield folder
    finally:
        delete_if_owned(spark, folder)


def rename_if_absent(spark: SparkSession, staging_path: str, target: str) -> None:
    """Atomically rename a staged file or folder, unless an earlier attempt created `target`."""
    file_system, path = hadoop_path(spark, target)
    if not file_system.exists(path):
        file_system.mkdirs(path.getParent())
        if not file_system.rename(hadoop_path(spark, staging_path)[1], path):
            raise OSError(f"Could not move {staging_path} to {target}.")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob. A missing folder matches nothing."""
    file_system, path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists, without a directory listing."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def literal_path(location: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def is_file(spark: SparkSession, location: str) -> bool:
    """Check whether a path exists and is a regular file."""
    file_system, path = hadoop_path(spark, location)
    return file_system.isFile(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, path = hadoop_path(spark, location)
    file_system.create(path, False).close()


def write_pointer(spark: SparkSession, location: str, content: str) -> None:
    """Atomically write a one-line pointer file, so readers see either the old or new content."""
    staging_path = f"{location}.{uuid.uuid4().hex}"
    file_system, path = raw_hadoop_path(spark, staging_path)
    with closing(file_system.create(path, False)) as stream:
        stream.write(f"{content}\n".encode())
    replace_file(spark, staging_path, location)


def replace_file(spark: SparkSession, staging_path: str, location: str) -> None:
    """Atomically replace the file at `location` with a staged file."""
    file_system, target = raw_hadoop_path(spark, location)
    _, source = raw_hadoop_path(spark, staging_path)
    file_system.mkdirs(target.getParent())
    # A plain rename overwrites atomically on POSIX. HDFS needs the explicit OVERWRITE option.
    if not file_system.rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(source, target, options)


def read_pointer(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, such as one from `write_pointer`, or return None if it is missing."""
    file_system, path = raw_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode().strip()


def raw_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Like `hadoop_path`, but bypass local checksums, which go stale when a file is replaced."""
    file_system, path = hadoop_path(spark, location)
    is_checksummed = is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    )
    return file_system.getRawFileSystem() if is_checksummed else file_system, path


def hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a local, HDFS or object store location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
