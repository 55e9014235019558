"""Data collection metrics: ingest counts, coverage, load balance, yield and backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from jobloom.functions.columns import floor_to
from jobloom.functions.keys import posting_key, unit_id
from jobloom.operators.countries import country_list
from jobloom.operators.details import filter_successful_captures, parse_details
from jobloom.operators.keyed import first_per_key, lookup_join
from jobloom.operators.listings import (
    explode_cards,
    parse_captures,
    valid_card_count,
    valid_cards,
)
from jobloom.operators.paging import consumed_pages
from jobloom.operators.units import build_units, known_units, assign_slice
from jobloom.schemas import CAPTURE_ORDER, SEARCH_KEYS, TAG_COLUMNS
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_tables


def compute_ingest_counts(
    search_pages: DataFrame, cursors: DataFrame, units: DataFrame
) -> DataFrame:
    """Compute dry-run ingest counts per device, plus a total row with a null `device_id`."""
    is_known_unit = col("job_idx").isNotNull()
    capture_counts = (
        lookup_join(
            search_pages.select("capture_id", *SEARCH_KEYS).distinct(),
            units,
            ["unit_id"],
        )
        .rollup("device_id")
        .agg(
            count("*").alias("captures"),
            count_if(~is_known_unit).alias("unknown_captures"),
            count_distinct(when(is_known_unit, struct(*SEARCH_KEYS))).alias("units"),
        )
    )
    valid_url = when(col("valid"), col("job_url"))
    consumed_counts = (
        explode_cards(consumed_pages(search_pages, cursors, "job_url", units=units))
        .rollup("device_id")
        .agg(
            count_if(col("card_pos") == 0).alias("pages_consumed"),
            count_if("valid").alias("valid_cards"),
            count_if(~col("valid")).alias("invalid_cards"),
            count_distinct(*SEARCH_KEYS, valid_url).alias("rows_saved"),
            count_distinct(valid_url).alias("unique_urls"),
        )
    )
    # A rollup over empty input has no total row, so add one explicitly.
    total_row = search_pages.sparkSession.range(1).select(
        lit(None).cast("string").alias("device_id")
    )
    counts = capture_counts.unionByName(
        consumed_counts, allowMissingColumns=True
    ).unionByName(total_row, allowMissingColumns=True)
    metrics = [name for name in counts.columns if name != "device_id"]
    return (
        counts.groupBy("device_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .fillna(0)
    )


def measure_coverage(
    units: DataFrame, search_pages: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return each search unit's capture status and its capture, device and posting counts."""
    capture_stats = (
        search_pages.select(
            *SEARCH_KEYS, *CAPTURE_ORDER, col("html").isNull().alias("failed")
        )
        .distinct()
        .groupBy("unit_id")
        .agg(
            count("*").alias("captures"),
            count_if("failed").alias("failed_captures"),
            count_distinct("device_id").alias("devices"),
            F.max("captured_at").alias("last_captured_at"),
        )
    )
    posting_counts = postings.groupBy(unit_id().alias("unit_id")).agg(
        count("*").alias("postings")
    )
    status = (
        when(col("captures") == 0, "never")
        .when(col("captures") == col("failed_captures"), "failing")
        .otherwise("captured")
    )
    return (
        units.select("unit_id")
        .join(capture_stats, "unit_id", "left")
        .join(posting_counts, "unit_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def compute_slice_balance(
    units: DataFrame, postings: DataFrame, max_devices: int = 16
) -> DataFrame:
    """Compute the posting load per slice of the unit matrix, for 2 to `max_devices` devices."""
    join_keys = ["device_count", "device_no"]
    device_counts = explode(sequence(lit(2), lit(max_devices))).alias("device_count")
    loads = (
        units.join(postings.groupBy(*TAG_COLUMNS).count(), list(TAG_COLUMNS), "left")
        .select("unit_idx", "count", device_counts)
        .groupBy("device_count", assign_slice(col("device_count")).alias("device_no"))
        .agg(count("*").alias("units"), F.sum("count").alias("postings"))
    )
    slices = (
        units.sparkSession.range(1)
        .select(device_counts)
        .withColumn("device_no", explode(sequence(lit(1), "device_count")))
    )
    mean_load = avg("postings").over(Window.partitionBy("device_count"))
    slice_loads = slices.join(loads, join_keys, "left").fillna(0)
    return slice_loads.withColumn("load_ratio", try_divide("postings", mean_load))


def compute_yield_by_depth(
    search_pages: DataFrame, postings: DataFrame, bucket_size: int = 25
) -> DataFrame:
    """Count pages and new postings first seen in each bucket of `bucket_size` result offsets."""
    pages = parse_captures(filter_successful_captures(search_pages), "job_url")
    depth_bucket = floor_to("start_index", bucket_size).alias("depth_from")
    pages = checkpoint(pages.select(depth_bucket, *CAPTURE_ORDER, "cards"))
    page_counts = pages.groupBy("depth_from").agg(
        count("*").alias("pages"), F.sum(valid_card_count()).alias("valid_cards")
    )
    key = posting_key().alias("posting_key")
    occurrences = valid_cards(pages).select(key, "depth_from", *CAPTURE_ORDER)
    new_posting_counts = (
        first_per_key(occurrences, ["posting_key"], CAPTURE_ORDER)
        .join(postings.select(key).distinct(), "posting_key", "left_anti")
        .groupBy("depth_from")
        .agg(count("*").alias("new_postings"))
    )
    depth_counts = page_counts.join(new_posting_counts, "depth_from", "left").fillna(0)
    return depth_counts.withColumn("new_per_page", col("new_postings") / col("pages"))


def find_missing_descriptions(
    search_pages: DataFrame, detail_pages: DataFrame
) -> DataFrame:
    """Return listed postings that have no captured description under any of their URLs."""
    key = posting_key().alias("posting_key")
    listings = (
        valid_cards(parse_captures(search_pages, "job_url"))
        .groupBy(key)
        .agg(
            F.min("job_url").alias("job_url"),
            count("*").alias("sightings"),
            F.max("captured_at").alias("last_seen_at"),
        )
    )
    pages = detail_pages.withColumn("failed", col("html").isNull())
    fetch_stats = (
        parse_details(pages, "description")
        .groupBy(key)
        .agg(
            count_distinct("capture_id").alias("attempts"),
            bool_and("failed").alias("failed"),
            bool_or(col("description") != "").alias("done"),
        )
    )
    reason = when(col("attempts") == 0, "never_fetched").when(
        col("failed"), "fetch_failed"
    )
    return (
        listings.join(fetch_stats, "posting_key", "left")
        .fillna({"attempts": 0, "done": False})
        .filter(~col("done"))
        .select(
            *listings.columns,
            "attempts",
            reason.otherwise("no_description").alias("reason")
        )
    )


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ingest counts per device and in total, from captured pages to saved rows."""
    pages, cursors, *catalogue = read_tables(
        spark, tables_dir, "search_pages", "saved_cursors", "taxonomy", "countries"
    )
    return compute_ingest_counts(pages, cursors, known_units(*catalogue))


def unit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report capture status and posting counts for every search unit in the full matrix."""
    pages, postings, *catalogue = read_tables(
        spark, tables_dir, "search_pages", "job_postings", "taxonomy", "countries"
    )
    return measure_coverage(known_units(*catalogue), pages, postings)


def slice_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report load skew when the default matrix is split round-robin across 2 to 16 devices."""
    taxonomy, countries, postings = read_tables(
        spark, tables_dir, "taxonomy", "countries", "job_postings"
    )
    return compute_slice_balance(
        build_units(taxonomy, country_list(countries, full=False)), postings
    )


def page_depth_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count new postings by result depth, to help choose a pagination limit."""
    return compute_yield_by_depth(
        *read_tables(spark, tables_dir, "search_pages", "job_postings")
    )


def detail_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List postings that are still missing a description, with one URL to fetch for each."""
    return find_missing_descriptions(
        *read_tables(spark, tables_dir, "search_pages", "detail_pages")
    )
