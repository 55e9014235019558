"""Parse job records from JSON lines and merge records from multiple sources."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, size, to_json, when

from jobloom.functions.columns import evaluate_once
from jobloom.functions.text import is_blank
from jobloom.operators.keyed import broadcast_if_small, first_per_key
from jobloom.schemas import RECORD_FIELDS, RECORD_STRUCT
from jobloom.sources.storage import checkpoint

# The source name of records that an earlier merge has already accepted.
CANONICAL = "canonical"

# The URL is the final tiebreaker, making the sort order deterministic across merges.
CANONICAL_ORDER = ("country", "category", "keyword", "job_title", "job_url")

_WRAPPED_RECORD_SCHEMA = f"values array<{RECORD_STRUCT}>, closed boolean, error string"

# Spark reads a number, boolean, array or object into a string field as its JSON text.
_NON_STRING_PATTERN = r'\A(?:[\[{]|(?:true|false|-?[\d.]+(?:[eE].*)?|"-?Infinity")\z)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line_text`, adding its `line_status` and the ten record fields.

    A line is 'good' if it is exactly one JSON object whose record fields are each absent, null or
    of the expected type; other fields are ignored. Otherwise it is 'blank' or 'bad', and its record
    fields are undefined.
    """
    # Spark stops parsing after one complete value. Wrap the line to detect concatenated records.
    wrapped = concat(lit('{"values":['), "line_text", lit('],"closed":true}'))
    json = from_json(wrapped, _WRAPPED_RECORD_SCHEMA, _STRICT_JSON_OPTIONS)
    parsed = lines.withColumn("_json", evaluate_once(json))

    values = col("_json.values")
    record = get(values, 0)
    is_object = (size(values) == 1) & record.isNotNull()
    is_well_formed = col("_json.error").isNull() & col("_json.closed") & is_object
    status = (
        when(is_well_formed & _text_fields_are_strings(record), "good")
        .when(is_blank("line_text"), "blank")
        .otherwise("bad")
    )
    fields = (record[name].alias(name) for name in RECORD_FIELDS)
    return parsed.select(*lines.columns, status.alias("line_status"), *fields)


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Return the records from 'good' lines, validating each line independently."""
    parsed = parse_lines(lines)
    return parsed.filter(col("line_status") == "good").drop("line_text", "line_status")


def drop_corrupt_files(shard_lines: DataFrame) -> DataFrame:
    """Drop all lines of any `file_name` that contains a 'bad' line, as a merge does."""
    bad_lines = parse_lines(shard_lines).filter(col("line_status") == "bad")
    corrupt_files = checkpoint(bad_lines.select("file_name").distinct())
    return shard_lines.join(broadcast_if_small(corrupt_files), "file_name", "left_anti")


def union_sources(postings: DataFrame, shard_lines: DataFrame) -> DataFrame:
    """Union the postings with all valid shard records, including `source` and `line_no`."""
    canonical_records = postings.withColumn("source", lit(CANONICAL))
    shard_records = parse_valid_records(shard_lines).withColumnRenamed(
        "file_name", "source"
    )
    return shard_records.unionByName(canonical_records, allowMissingColumns=True)


def union_valid_sources(postings: DataFrame, shard_lines: DataFrame) -> DataFrame:
    """Like `union_sources`, but exclude the corrupt files that a merge would skip."""
    return union_sources(postings, drop_corrupt_files(shard_lines))


def merge_order(*position_cols: str) -> list[Column]:
    """Return the merge precedence: canonical first, then by file name and `position_cols`."""
    return [col("source") != CANONICAL, col("source"), *map(col, position_cols)]


def deduplicate_records(
    records: DataFrame,
    key: str = "job_url",
    position_cols: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Keep the first record per key in `merge_order`, even if a later one is more complete."""
    return first_per_key(records, [key], merge_order(*position_cols))


def flatten_salary(df: DataFrame) -> DataFrame:
    """Flatten the salary struct into its three fields, preserving column order."""
    return df.select(*("salary.*" if name == "salary" else name for name in df.columns))


def _text_fields_are_strings(record: Column) -> Column:
    """Check whether a record's text fields were JSON strings in the source line.

    The few ambiguous lines are parsed again as variants, which preserve their JSON types.
    """
    text_fields = [record[name] for name in RECORD_FIELDS if name != "salary"] + [
        record.salary.currency
    ]
    ambiguity_checks = (field.rlike(_NON_STRING_PATTERN) for field in text_fields)
    variant_record = from_json("line_text", RECORD_STRUCT.replace("string", "variant"))
    json_options = {"ignoreNullFields": "false"}
    types_match = to_json(variant_record, json_options) == to_json(record, json_options)
    return when(reduce(or_, ambiguity_checks), types_match).otherwise(True)
