"""Posting history: appearances in search results and changes to detail pages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from jobloom.functions.columns import digest
from jobloom.functions.dates import period_start, utc_day, valid_date
from jobloom.functions.keys import posting_key
from jobloom.operators.details import filter_successful_captures, parse_details
from jobloom.operators.listings import parse_captures, valid_cards
from jobloom.schemas import CAPTURE_ORDER
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_table


def compute_posting_lifetimes(search_pages: DataFrame) -> DataFrame:
    """Compute each posting's appearance counts, first/last seen, best rank and discovery lag."""
    lifetimes = (
        valid_cards(parse_captures(search_pages, "job_url", "posted_date"))
        .groupBy(posting_key().alias("posting_key"))
        .agg(
            count("*").alias("sightings"),
            count_distinct("job_url").alias("urls"),
            count_distinct("unit_id").alias("units"),
            F.min("captured_at").alias("first_seen_at"),
            F.max("captured_at").alias("last_seen_at"),
            count_distinct(utc_day("captured_at")).alias("days_seen"),
            F.min(col("start_index") + col("card_pos") + 1).alias("best_rank"),
            F.min(valid_date("posted_date")).alias("posted_on"),
        )
    )
    return lifetimes.withColumn(
        "discovery_days", datediff(utc_day("first_seen_at"), "posted_on")
    )


def build_page_versions(detail_pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per URL, starting a version when description or pay changes."""
    state = struct(digest("description").alias("description"), "pay_text")
    captures = (
        parse_details(
            filter_successful_captures(detail_pages), "description", "pay_text"
        )
        .dropna(subset="description")
        .select("job_url", *CAPTURE_ORDER, state.alias("state"))
        .distinct()
    )
    # Also assign each version's first capture to the previous version, to set its `valid_to`.
    version = col("own_version")
    is_version_start = col("opens_version")
    target_versions = when(
        is_version_start & (version > 1), array(version, version - 1)
    ).otherwise(array(version))
    in_version = col("version_no") == version

    def has_changed(field: str) -> Column:
        differs = ~col("state")[field].eqNullSafe(col("previous")[field])
        return bool_or(in_version & (version > 1) & differs)

    return (
        _assign_version_numbers(captures)
        .withColumn("version_no", explode(target_versions))
        .groupBy("job_url", "version_no")
        .agg(
            F.min("captured_at").alias("valid_from"),
            F.min(when(~in_version, col("captured_at"))).alias("valid_to"),
            count_if(in_version).alias("captures"),
            F.min(when(in_version, col("state.pay_text"))).alias("pay_text"),
            has_changed("description").alias("description_changed"),
            has_changed("pay_text").alias("pay_changed"),
        )
    )


def posting_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each posting's appearances across all searches."""
    return compute_posting_lifetimes(read_table(spark, tables_dir, "search_pages"))


def posting_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each detail page's version history, showing when its description or pay changed."""
    return build_page_versions(read_table(spark, tables_dir, "detail_pages"))


def _assign_version_numbers(captures: DataFrame) -> DataFrame:
    """Add the `previous` state, `opens_version` flag and `own_version` number to each capture.

    A promoted URL can account for a large share of all captures. To avoid partition skew, one
    window runs over the captures per URL and hour, and a second over each URL's hourly summaries.
    """
    hour_keys = ["job_url", "hour"]
    hour_window = Window.partitionBy(*hour_keys).orderBy(*CAPTURE_ORDER)
    state = col("state")
    previous_state = col("previous")
    with_changes = checkpoint(
        captures.withColumn("hour", period_start("captured_at", timedelta(hours=1)))
        .withColumn("previous", lag(state).over(hour_window))
        .withColumn("changes", count_if(state != previous_state).over(hour_window))
    )

    url_window = Window.partitionBy("job_url").orderBy("hour")
    hour_starts_version = ~col("first_state").eqNullSafe(col("state_before"))
    cumulative_versions = F.sum(hour_starts_version.cast("int") + col("changes")).over(
        url_window
    )
    hourly_summary = (
        with_changes.groupBy(*hour_keys)
        .agg(
            min_by(state, "changes").alias("first_state"),
            max_by(state, "changes").alias("last_state"),
            F.max("changes").alias("changes"),
        )
        .withColumn("state_before", lag("last_state").over(url_window))
        .select(
            *hour_keys,
            "state_before",
            (cumulative_versions - col("changes")).alias("opening")
        )
    )
    return (
        with_changes.join(hourly_summary, hour_keys)
        .withColumn("previous", coalesce(previous_state, "state_before"))
        .withColumn("opens_version", ~state.eqNullSafe(previous_state))
        .withColumn("own_version", (col("opening") + col("changes")).cast("int"))
    )
