"""Corpus table reader and column expressions for ids, text, join keys and compression."""

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from jobloom.functions.columns import ColumnOrName

WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, tables_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `documents`, `pages`, `labels` or `benchmark` from `tables_dir/NAME.parquet`."""
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def id_column(name: str = "doc_id") -> Column:
    """Cast an id column to a 64-bit integer."""
    return col(name).cast("long").alias(name)


def text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def content_key(value: ColumnOrName) -> Column:
    """Hash a string or binary value to a compact 16-byte key (truncated SHA-256)."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids.

    Rows share a key only if both id and text match, so duplicate text alone does not cause skew.
    """
    prefix = coalesce(id_column().cast("string"), lit(""))
    return content_key(concat_ws(":", prefix, text_column())).alias("key")


def zstd_compress(data: ColumnOrName) -> Column:
    """Compress each value into a Zstandard frame, roughly halving the shuffle size of prose."""

    def compress(values: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(value.as_py()) for value in values], pa.binary()
        )

    return arrow_udf(compress, "binary")(data)
