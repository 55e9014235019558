"""Key expressions for postings, search units and shards."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split_part,
    substring_index,
)

from jobloom.functions.columns import ColumnOrName
from jobloom.schemas import TAG_COLUMNS


def posting_key(job_url: ColumnOrName = "job_url") -> Column:
    """Strip a URL's query string and fragment, which only contain tracking parameters."""
    return substring_index(substring_index(job_url, "?", 1), "#", 1)


def unit_id() -> Column:
    """Build the search unit ID `country|category|keyword`; null if any tag is missing."""
    return concat("country", lit("|"), "category", lit("|"), "keyword")


def unit_tags() -> dict[str, Column]:
    """Split a known unit's `unit_id` into country, category and keyword, keyed by column name."""
    return {
        tag: split_part("unit_id", lit("|"), lit(n))
        for n, tag in enumerate(TAG_COLUMNS, 1)
    }


def shard_id(device_id: ColumnOrName = "device_id") -> Column:
    """Sanitize a device ID for use in a file name. Different devices may map to the same shard."""
    return regexp_replace(device_id, r"[^\p{L}\p{N}_-]", "_")


def shard_file_name(shard: ColumnOrName, file_format: str = "jsonl") -> Column:
    """Build a shard's file name, `jobs.SHARD_ID.FORMAT`."""
    return concat(lit("jobs."), shard, lit(f".{file_format}"))


def extract_shard_id(file_name: ColumnOrName) -> Column:
    """Extract the shard ID from a shard's file name."""
    return regexp_extract(file_name, r"\Ajobs\.(.*)\.[a-z]+\z", 1)
