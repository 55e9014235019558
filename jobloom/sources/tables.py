"""Readers for the Parquet input tables: captures, cursors, postings and the catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.schemas import TABLE_SCHEMAS
from jobloom.sources.storage import is_file

# An evenly distributed repartition key for each table that is expensive to parse.
_REPARTITION_COLUMNS = {
    "search_pages": "capture_id",
    "detail_pages": "capture_id",
    "shard_lines": "line_no",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `tables_dir/NAME.parquet` with its declared schema."""
    return read_files(spark, tables_dir, name, [table_path(tables_dir, name)])


def table_path(tables_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder that receives new files."""
    return f"{tables_dir}/{name}.parquet"


def read_files(
    spark: SparkSession, tables_dir: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read the given files of a table, including any partition columns.

    Pages compress so well that a single file split can take minutes to parse. Tables that are
    expensive to parse are repartitioned if they have too few splits to use the whole cluster.
    Large tables are never shuffled.
    """
    root = table_path(tables_dir, name)
    options = (
        {} if list(paths) == [root] or is_file(spark, root) else {"basePath": root}
    )
    df = spark.read.schema(TABLE_SCHEMAS[name]).options(**options).parquet(*paths)
    parallelism = spark.sparkContext.defaultParallelism
    if name in _REPARTITION_COLUMNS and 2 * df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, _REPARTITION_COLUMNS[name])
    return df


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, tables_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
