"""Streaming jobs for search page listings: ingest, bounded deduplication and detail page joins."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from jobloom.functions.dates import microseconds
from jobloom.functions.pages import CARD_FIELDS
from jobloom.functions.text import empty_to_null
from jobloom.operators.asof import asof_join_forward
from jobloom.operators.details import (
    enrich_records,
    filter_successful_captures,
    parse_details,
)
from jobloom.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    bloom_filter_include,
)
from jobloom.operators.listings import (
    cards_to_records,
    join_units,
    parse_pages,
    valid_cards,
)
from jobloom.plans.compaction import compact_shards
from jobloom.plans.ingest import append_records, stored_listings
from jobloom.schemas import CAPTURE_ORDER, LISTING_KEYS, SEARCH_KEYS
from jobloom.sources.data_folder import DataFolder
from jobloom.sources.storage import checkpoint, scratch_table
from jobloom.streaming.base import StreamJob, is_first_batch, with_batch_time
from jobloom.streaming.output import StoredTable

_ARRIVAL_PERIOD = timedelta(days=2)

_SIGHTINGS_SCHEMA = (
    "device_id string, unit_id string, job_url string, capture_id bigint, captured_at timestamp, "
    "period bigint"
)
_ARRIVALS_SCHEMA = (
    "job_url string, at bigint, capture_id bigint, is_detail boolean, description string, "
    "period bigint"
)
_MATCHES_SCHEMA = "capture_id bigint, job_url string, detail_capture_id bigint, wait bigint, description string"


def _select_best_matches(added: DataFrame) -> DataFrame:
    # A later batch can only improve a match, so keep the one with the earliest detail capture.
    order = [col("wait").isNull(), "wait", "detail_capture_id"]
    return first_per_key(added, ["capture_id", "job_url"], order)


def _get_periods_in_range(
    batch: DataFrame, ts: Column, tolerance: int, length: int
) -> list[int]:
    """Return the periods within `tolerance` of the batch's timestamps.

    The size of the collected result is bounded by the time range, not the row count.
    """
    first = floor((ts - tolerance) / length)
    last = floor((ts + tolerance) / length)
    periods = batch.select(explode(sequence(first, last))).distinct()
    return [period for (period,) in periods.collect()]


class StreamIngest(StreamJob):
    """Appends each listing for the given `units` to its device's shard when it is first seen.

    Every page is processed, however late, and cursors are ignored. The shards are the merge input.

    The state store holds two kinds of keys: listings seen so far, and URLs with their latest
    detail fields. The folder's parsed detail pages are streamed into it once. Cards look up details
    by URL, so a batch reads descriptions only for its own URLs. A listing is enriched from the
    detail pages available at that point and is never updated afterwards.
    """

    output_mode = "update"

    def __init__(self, folder: DataFolder, detail_pages: DataFrame, units: DataFrame):
        super().__init__(folder.spark, f"{folder.path}/streams/ingest")
        self.folder = folder
        self.units = broadcast_if_small(checkpoint(units))
        self.add_details(detail_pages)

    def add_details(self, detail_pages: DataFrame) -> None:
        """Add detail pages for enriching subsequent batches. Only new captures are parsed."""
        self.folder.detail_pages.add(detail_pages)

    def transform(self, search_pages: DataFrame) -> DataFrame:
        """Emit a `card` row for each new listing and an `offer` row with its URL's details."""
        cards = valid_cards(
            join_units(parse_pages(search_pages, *CARD_FIELDS), self.units)
        )
        fields = (name for name in CARD_FIELDS if name not in LISTING_KEYS)
        card = struct("job_idx", "start_index", "card_pos", *fields).alias("card")
        # Emit two rows per card: one keyed by listing, and one by URL only (null search keys).
        key_rows = inline(array(struct(*SEARCH_KEYS, card), lit(None)))
        lookups = cards.select("job_url", key_rows, lit(True).alias("asks"))
        detail = struct(*CAPTURE_ORDER, "page_description", "page_salary").alias(
            "offer"
        )
        details = self.folder.detail_pages.table.read_stream().filter(~col("failed"))
        rows = lookups.unionByName(
            details.select("job_url", detail), allowMissingColumns=True
        )

        is_requested = F.max(when(col("asks"), col("_batch"))) == F.max("_batch")
        should_emit = when(F.min("card").isNotNull(), is_first_batch()).otherwise(
            is_requested
        )
        return (
            with_batch_time(rows)
            .groupBy(*LISTING_KEYS)
            .agg(F.min("card"), F.max("offer"), should_emit)
            .toDF(*LISTING_KEYS, "card", "offer", "is_wanted")
            .filter("is_wanted")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        shards = self.folder.shards
        label = f"{self.query_id()}-{batch_id}"
        if not shards.commits.has(label):
            cards = batch.filter(isnotnull("card")).select(*LISTING_KEYS, "card.*")
            details = batch.filter(isnotnull("offer")).select("job_url", "offer.*")
            append_records(
                shards, enrich_records(cards_to_records(cards), details), label=label
            )

    def compact(self) -> None:
        """Compact the shards' small appended files. Safe to call while the job is running."""
        compact_shards(self.folder)

    def read(self) -> DataFrame:
        return stored_listings(self.folder.shards)


class RecentDedup(StreamJob):
    """Emits a listing unless it was already emitted within `remember` of its capture time.

    The job's only state is its own output, partitioned by period. Each batch is deduplicated by
    listing and reads only its own and adjacent periods, so its cost stays bounded on an unbounded
    stream. There is no watermark, so even very late listings are never dropped.
    Duplicates outside the window are left to the merge.
    """

    reuses_batch = False
    tables = {"sightings": StoredTable(_SIGHTINGS_SCHEMA)}

    def __init__(
        self, spark: SparkSession, path: str, remember: timedelta = timedelta(days=7)
    ):
        super().__init__(spark, path)
        self.remember = microseconds(remember)

    def transform(self, search_pages: DataFrame) -> DataFrame:
        cards = valid_cards(parse_pages(search_pages, "job_url"))
        return cards.select(*LISTING_KEYS, "capture_id", "captured_at")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        ts = unix_micros("captured_at")
        with scratch_table(
            self.spark, first_per_key(batch, LISTING_KEYS, CAPTURE_ORDER)
        ) as unique:
            periods = _get_periods_in_range(unique, ts, self.remember, self.remember)
            history = self.output.read("sightings", periods)
            emitted = bloom_filter_include(
                history, unique.select(*LISTING_KEYS)
            ).select(struct(*LISTING_KEYS).alias("listing"), ts.alias("passed_at"))
            is_recent = F.abs(ts - col("passed_at")) < self.remember
            is_duplicate = (struct(*LISTING_KEYS) == col("listing")) & is_recent
            new_listings = unique.join(emitted, is_duplicate, "left_anti")
            period = floor(ts / self.remember)
            self.output.add(
                batch_id, sightings=new_listings.withColumn("period", period)
            )

    def read(self) -> DataFrame:
        return self.output.read("sightings").drop("period")


class DetailJoin(StreamJob):
    """Joins each listing to the first capture of its detail page within `max_wait` after it.

    Either side may arrive first, and arbitrarily late. A stream-stream join could then never emit
    an unmatched listing, and would pair every occurrence of a promoted URL with every capture of
    it. Instead, events are stored partitioned by period, and a batch reads only those it needs.
    """

    tables = {
        "arrivals": StoredTable(_ARRIVALS_SCHEMA),
        "matches": StoredTable(_MATCHES_SCHEMA, _select_best_matches),
    }

    def __init__(
        self, spark: SparkSession, path: str, max_wait: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, path)
        self.max_wait = microseconds(max_wait)

    def transform(self, search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
        capture_cols = ("job_url", unix_micros("captured_at").alias("at"), "capture_id")
        listings = valid_cards(parse_pages(search_pages, "job_url")).select(
            *capture_cols, lit(False).alias("is_detail")
        )
        details = parse_details(
            filter_successful_captures(detail_pages), "description"
        ).select(*capture_cols, lit(True).alias("is_detail"), "description")
        return listings.unionByName(details, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        period_micros = microseconds(_ARRIVAL_PERIOD)
        periods = _get_periods_in_range(batch, col("at"), self.max_wait, period_micros)
        if not periods:
            return
        history = self.output.read("arrivals", periods).drop("period")
        candidates = bloom_filter_include(history, batch.select("job_url")).withColumn(
            "is_new", lit(False)
        )
        rows = candidates.unionByName(batch.withColumn("is_new", lit(True)))

        listings = rows.filter("NOT is_detail").distinct()
        details = rows.filter("is_detail").distinct()
        matches = (
            asof_join_forward(listings, details, "job_url", "at", self.max_wait)
            .filter(col("is_new") | col("next.is_new"))
            .select(
                "capture_id",
                "job_url",
                col("next.capture_id").alias("detail_capture_id"),
                (col("next.at") - col("at")).alias("wait"),
                empty_to_null("next.description").alias("description"),
            )
        )
        arrivals = batch.withColumn("period", floor(col("at") / period_micros))
        self.output.add(batch_id, arrivals=arrivals, matches=matches)

    def read(self) -> DataFrame:
        wait_ms = floor(col("wait") / 1000).alias("wait_ms")
        matches = self.output.read("matches")
        return matches.select(
            "capture_id", "job_url", "detail_capture_id", wait_ms, "description"
        )
