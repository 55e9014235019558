"""A persistent cache of parsed pages, so that each capture is parsed only once.

Raw HTML is much larger than the extracted fields and can only be parsed in Python. Each capture is
therefore parsed once per data folder, regardless of device or cursor position, and later runs use
the stored fields. New captures are detected from these tables alone: first by source file, then by
capture ID. IDs and timestamps may arrive out of order.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from jobloom.functions.pages import CARD_FIELDS
from jobloom.operators.counting import RowCounter
from jobloom.operators.details import parse_offers
from jobloom.operators.keyed import (
    broadcast_if_small,
    fits_broadcast,
    bloom_filter_include,
)
from jobloom.operators.listings import parse_pages
from jobloom.schemas import SALARY_STRUCT, SEARCH_KEYS
from jobloom.sources.derived import DerivedTable, SourceFile, get_read_paths
from jobloom.sources.formats import file_path
from jobloom.sources.storage import literal_path, materialize
from jobloom.sources.tables import empty_table, read_files, table_path

_CAPTURE_SCHEMA = "capture_id bigint, captured_at timestamp, failed boolean"
_CARD_SCHEMA = ", ".join(
    ["valid: boolean", *(f"{name}: string" for name in CARD_FIELDS)]
)
_SEARCHES_SCHEMA = f"device_id string, unit_id string, start_index bigint, cards array<struct<{_CARD_SCHEMA}>>"
_DETAILS_SCHEMA = (
    f"job_url string, page_description string, page_salary {SALARY_STRUCT}"
)


class ParsedBatch(NamedTuple):
    """The `pages` parsed in one call, with counts of total `captures` and `failed` captures."""

    pages: DataFrame
    captures: int = 0
    failed: int = 0


class ParsedPages:
    """A table with one parsed row per capture ingested from the input table `name`."""

    def __init__(
        self, table: DerivedTable, name: str, parse_fn: Callable, order: Sequence[str]
    ):
        self.table = table
        self.name = name
        self._parse = parse_fn
        self._order = order

    @classmethod
    def of_searches(cls, spark: SparkSession, folder: str) -> "ParsedPages":
        """Open the table of search pages parsed by `parse_pages`, with all card fields."""
        table = DerivedTable(
            spark, f"{folder}/search_pages", f"{_CAPTURE_SCHEMA}, {_SEARCHES_SCHEMA}"
        )
        return cls(
            table,
            "search_pages",
            lambda pages: parse_pages(pages, *CARD_FIELDS),
            SEARCH_KEYS,
        )

    @classmethod
    def of_details(cls, spark: SparkSession, folder: str) -> "ParsedPages":
        """Open the table of detail pages parsed by `parse_offers`."""
        table = DerivedTable(
            spark, f"{folder}/detail_pages", f"{_CAPTURE_SCHEMA}, {_DETAILS_SCHEMA}"
        )
        return cls(table, "detail_pages", parse_offers, ["job_url"])

    def add_arrivals(self, tables_dir: str) -> ParsedBatch:
        """Ingest new captures from `tables_dir`, reading only unprocessed files."""
        spark = self.table.spark
        if files := self.table.unread([table_path(tables_dir, self.name)]):
            return self.add(
                read_files(spark, tables_dir, self.name, get_read_paths(files)), files
            )
        return ParsedBatch(empty_table(spark, self.table.schema))

    def add(self, pages: DataFrame, files: Sequence[SourceFile] = ()) -> ParsedBatch:
        """Parse and append the captures that are not yet stored, deduplicated by `capture_id`."""
        parsed_df = self._parse(self._unparsed(pages)).dropDuplicates(["capture_id"])
        counter = RowCounter(failed=col("failed"))
        stored_df = self.table.add(
            counter.watch(parsed_df.sortWithinPartitions(*self._order)), files
        )
        return ParsedBatch(stored_df, counter["rows"], counter["failed"])

    def read(self) -> DataFrame:
        """Read all parsed captures."""
        return self.table.read()

    def compact(self) -> list[str]:
        """Compact the table, sorting last by ID so that range partitioning can split a hot key."""
        return self.table.compact([*self._order, "capture_id"])

    def fetch(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the captures selected by `filter_fn`, possibly with false positives.

        `filter_fn` reads a few narrow columns and must preserve `capture_id` and `file`. Cards and
        descriptions are then read only from the matching files, which prunes most earlier batches.
        """
        if len(self.table.folders()) < 2:
            return self.read()
        with_file_df = self.read().withColumn("file", file_path())
        selected_df = materialize(filter_fn(with_file_df).select("capture_id", "file"))
        files = [
            literal_path(row.file)
            for row in selected_df.select("file").distinct().collect()
        ]
        return bloom_filter_include(
            self.table.read(files), selected_df.select("capture_id")
        )

    def _unparsed(self, pages: DataFrame) -> DataFrame:
        """Filter out captures that are already parsed, comparing only their IDs.

        HTML is shuffled only if both the new and the existing IDs are too large to broadcast.
        """
        if not self.table.folders():
            return pages
        ids = materialize(pages.select("capture_id").distinct())
        # IDs are assigned on arrival, so a range predicate lets Parquet skip most stored data.
        in_range = col("capture_id").between(
            *ids.agg(F.min(ids[0]), F.max(ids[0])).first()
        )
        candidate_ids = bloom_filter_include(
            self.read().filter(in_range).select("capture_id"), ids
        )
        existing_ids = materialize(ids.join(candidate_ids, "capture_id", "left_semi"))
        if fits_broadcast(existing_ids):
            return pages.join(broadcast(existing_ids), "capture_id", "left_anti")
        new_ids = broadcast_if_small(
            materialize(ids.join(existing_ids, "capture_id", "left_anti"))
        )
        return pages.join(new_ids, "capture_id", "left_semi")
