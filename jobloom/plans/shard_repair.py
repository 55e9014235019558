"""Repair corrupt shards for merging and deduplicate all shards, leaving the originals unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from jobloom.operators.keyed import lookup_join
from jobloom.operators.numbering import number_by_position, number_rows
from jobloom.operators.records import parse_lines
from jobloom.schemas import TAG_COLUMNS
from jobloom.sources.data_folder import DataFolder
from jobloom.sources.shards import ShardStore
from jobloom.sources.storage import checkpoint, materialize
from jobloom.sources.tables import read_table

_LINE_KEY = ["file_name", "line_no"]
_RECORD_KEY = ["file_name", "job_url", *TAG_COLUMNS]


def classify_lines(shard_lines: DataFrame) -> DataFrame:
    """Add a `verdict` to each line, and the `job_url` for valid lines.

    The verdict is 'blank' for a blank line, 'quarantined' for a malformed line, 'replayed' if an
    earlier valid line in the same file has the same URL and tags, and 'kept' otherwise. Records
    without a URL are never treated as duplicates.
    """
    status = col("line_status")
    url = when(status == "good", col("job_url")).alias("job_url")
    parsed = materialize(
        parse_lines(shard_lines).select(
            *_LINE_KEY, "line_text", status, url, *TAG_COLUMNS
        )
    )
    grouped = parsed.dropna(subset="job_url").groupBy(*_RECORD_KEY)
    verdict = (
        when(status == "blank", "blank")
        .when(status == "bad", "quarantined")
        .when(col("line_no") > col("first_line"), "replayed")
        .otherwise("kept")
    )
    with_first_line = lookup_join(
        parsed, grouped.agg(F.min("line_no").alias("first_line")), _RECORD_KEY
    )
    return with_first_line.select(
        *_LINE_KEY, "line_text", verdict.alias("verdict"), "job_url"
    )


def repair_lines(shard_lines: DataFrame, output: DataFolder) -> DataFrame:
    """Write kept lines to the output shards and malformed lines to the `quarantine` report.

    Returns the verdict for every line, with `new_line_no` set for kept lines.
    """
    if output.shards.folders("jsonl"):
        raise ValueError(
            f"{output.path} already holds shards; repair into a new folder."
        )
    classified = materialize(classify_lines(shard_lines))
    clean_lines, malformed_lines = (
        classified.filter(col("verdict") == verdict)
        for verdict in ("kept", "quarantined")
    )
    output.reports.write("quarantine", malformed_lines.select(*_LINE_KEY, "line_text"))
    output.shards.append_lines(clean_lines.select(*_LINE_KEY, "line_text"))

    renumbered_lines = number_rows(
        clean_lines.drop("line_text"), "new_line_no", ["line_no"], by=["file_name"]
    )
    dropped_lines = classified.filter(col("verdict") != "kept").drop("line_text")
    return renumbered_lines.unionByName(dropped_lines, allowMissingColumns=True)


def repair_shards(shards: ShardStore, output: DataFolder) -> DataFrame:
    """Run `repair_lines` on a folder's JSONL shards, numbering lines from 1."""
    if shards.folder == output.shards.folder:
        raise ValueError("Repaired shards need a folder of their own.")
    lines = checkpoint(shards.lines().withColumnRenamed("source", "file_name"))
    return repair_lines(number_by_position(lines, "line_no", by=["file_name"]), output)


def shard_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each shard line's repair verdict and its line number in the repaired file."""
    return repair_lines(
        read_table(spark, tables_dir, "shard_lines"), DataFolder.scratch(spark)
    )
