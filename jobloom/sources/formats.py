"""JSON Lines and CSV readers and writers that round-trip arbitrary schemas."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    to_json,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from jobloom.session import run_concurrently, batched_listing
from jobloom.sources.tables import empty_table

FILE_FORMATS = ("jsonl", "csv")

# The columns that `with_file_position` adds.
FILE_POSITION_SCHEMA = "_block struct<folder: string, name_length: int, name: string, start: bigint>, _row bigint"

# Standard CSV. By default Spark escapes with backslashes and trims values on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_rows(
    df: DataFrame, folder: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Append `df` to a folder. JSON keeps null fields; CSV serializes nested columns as JSON."""
    if _is_csv(file_format):
        json_cols = {
            field.name: to_json(field.name, {"ignoreNullFields": "false"})
            for field in _get_nested_fields(df.schema)
        }
        writer = df.withColumns(json_cols).write.format("csv").options(**_CSV_OPTIONS)
    else:
        writer = df.write.format("json").option("ignoreNullFields", False)
    writer.partitionBy(*partition_by).mode("append").save(folder)


def for_each_format(spark: SparkSession, write_fn: Callable[[str], None]) -> None:
    """Call `write_fn` concurrently for each file format."""
    run_concurrently(spark, write_fn, FILE_FORMATS)


def read_rows(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: str,
    **options: str,
) -> DataFrame:
    """Read `write_rows` output, failing on malformed rows. CSV reads empty strings as null."""
    reader = spark.read.options(mode="FAILFAST", **options)
    if not paths:
        return empty_table(spark, schema)
    if not _is_csv(file_format):
        return reader.schema(schema).json(list(paths), lineSep="\n")
    fields = StructType.fromDDL(schema)
    nested = _get_nested_fields(fields)
    csv_schema = StructType(
        [StructField(f.name, StringType()) if f in nested else f for f in fields]
    )
    df = (
        reader.schema(csv_schema)
        .options(**_CSV_OPTIONS)
        .csv(list(paths), multiLine=True)
    )
    return df.withColumns({f.name: from_json(f.name, f.dataType) for f in nested})


def read_lines(spark: SparkSession, paths: Sequence[str], source: Column) -> DataFrame:
    """Read the files under `paths` as `line_text` rows with `source`, `file_id` and position."""
    if not paths:
        schema = (
            f"source string, file_id bigint, line_text string, {FILE_POSITION_SCHEMA}"
        )
        return empty_table(spark, schema)
    with batched_listing(spark):
        scan_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return with_file_position(scan_df).select(
        source.alias("source"),
        file_id(),
        col("value").alias("line_text"),
        "_block",
        "_row",
    )


def file_name() -> Column:
    """Return the decoded name of a row's source file. Spark reports it percent-encoded."""
    return _unquote(col("_metadata.file_name"))


def file_path() -> Column:
    """Return the decoded full path of a row's source file."""
    return _unquote(col("_metadata.file_path"))


def file_id() -> Column:
    """Hash the source file's path, size and modification time, so a modified file gets a new ID."""
    metadata_cols = (
        f"_metadata.{name}"
        for name in ("file_path", "file_size", "file_modification_time")
    )
    return xxhash64(*metadata_cols).alias("file_id")


def partition_value() -> Column:
    """Extract the partition value from the `KEY=VALUE` folder containing a row's source file."""
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    return _unquote(_unquote(substring_index(folder, "=", -1)))


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add the `_block` and `_row` sort keys that restore the write order of a file scan.

    A block is a single file split. Files written by Spark are ordered by commit.
    Shorter file names sort first because part numbers can exceed their zero padding.
    """
    name = col("_metadata.file_name")
    commit = substring_index(
        substring_index("_metadata.file_path", "/commit=", -1), "/", 1
    )
    block = struct(
        when(name.startswith("part-"), commit).otherwise("").alias("folder"),
        length(name).alias("name_length"),
        name.alias("name"),
        col("_metadata.file_block_start").alias("start"),
    )
    return scan_df.withColumns({"_block": block, "_row": monotonically_increasing_id()})


def _unquote(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _is_csv(file_format: str) -> bool:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {FILE_FORMATS}."
        )
    return file_format == "csv"


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        f for f in schema if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]
