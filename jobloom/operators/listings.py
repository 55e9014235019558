"""Parse captured search pages into job cards, and convert the cards to tagged listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    lit,
    posexplode,
    size,
    when,
)

from jobloom.functions.columns import evaluate_once
from jobloom.functions.keys import shard_file_name, shard_id, unit_id, unit_tags
from jobloom.functions.pages import (
    CARD_FIELDS,
    REQUIRED_CARD_FIELDS,
    search_cards,
    use_small_batches,
)
from jobloom.functions.salary import parse_salary
from jobloom.operators.keyed import first_per_key, last_per_key, lookup_join
from jobloom.operators.records import flatten_salary, parse_valid_records
from jobloom.operators.units import known_units
from jobloom.schemas import CAPTURE_ORDER, LISTING_KEYS, RECORD_FIELDS, SEARCH_KEYS
from jobloom.sources.tables import read_table, read_tables


def parse_pages(search_pages: DataFrame, *fields: str) -> DataFrame:
    """Replace each page's `html` with a `failed` flag and a `cards` array containing `fields`.

    All operators parse before shuffling, so only the extracted values cross the network.
    """
    use_small_batches(search_pages.sparkSession)
    cards = evaluate_once(search_cards("html", fields))
    parsed = search_pages.withColumn("cards", cards)
    return parsed.withColumn("failed", col("html").isNull()).drop("html")


def parse_captures(search_pages: DataFrame, *fields: str) -> DataFrame:
    """Run `parse_pages` and deduplicate by `capture_id`, for results sensitive to duplicates."""
    return parse_pages(search_pages, *fields).dropDuplicates(["capture_id"])


def valid_card_count() -> Column:
    """Return the number of valid cards on a parsed page."""
    return size(array_remove("cards.valid", False))


def explode_cards(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per card, with the page's columns and the position `card_pos`."""
    cards = parsed_pages.select("*", posexplode("cards").alias("card_pos", "card"))
    return cards.select("*", "card.*").drop("cards", "card", "failed")


def valid_cards(parsed_pages: DataFrame) -> DataFrame:
    """Return the cards that have a title, a company, a location and a link."""
    return explode_cards(parsed_pages).filter("valid").drop("valid")


def get_latest_cards(search_pages: DataFrame, *fields: str) -> DataFrame:
    """Return each `job_url`'s first valid card from the latest capture that contains one."""
    pages = search_pages.select(*CAPTURE_ORDER, "html")
    cards = valid_cards(parse_pages(pages, "job_url", *fields))
    return last_per_key(cards, ["job_url"], [*CAPTURE_ORDER, -col("card_pos")])


def join_units(df: DataFrame, units: DataFrame) -> DataFrame:
    """Inner join `df` to the output of `distinct_units`, adding each unit's `job_idx`."""
    return lookup_join(df, units, ["unit_id"], "inner")


def deduplicate_listings(
    cards: DataFrame, page_order: Sequence[str] = ("start_index",)
) -> DataFrame:
    """Keep the first card per URL in each device's search. Duplicates across searches remain."""
    return first_per_key(cards, LISTING_KEYS, [*page_order, "card_pos"])


def cards_to_records(cards: DataFrame) -> DataFrame:
    """Convert cards of known units to records by adding tags, a salary and a null description."""
    return cards.withColumns(
        unit_tags()
        | {
            "salary": parse_salary("salary_text"),
            "description": lit(None).cast("string"),
        }
    )


def validate_cards(search_pages: DataFrame, units: DataFrame) -> DataFrame:
    """Return each card with its missing required fields, validation verdict and search tags."""
    pages = parse_captures(search_pages, *REQUIRED_CARD_FIELDS)
    is_known_unit = col("job_idx").isNotNull()
    missing_fields = (when(col(name).isNull(), name) for name in REQUIRED_CARD_FIELDS)
    verdict = (
        when(~col("valid"), "invalid")
        .when(~is_known_unit, "unknown_unit")
        .otherwise("ok")
    )
    return explode_cards(lookup_join(pages, units, ["unit_id"])).select(
        "capture_id",
        "card_pos",
        "job_url",
        concat_ws(",", *missing_fields).alias("missing_fields"),
        verdict.alias("verdict"),
        *(when(is_known_unit, value).alias(tag) for tag, value in unit_tags().items()),
    )


def find_unseen_listings(search_pages: DataFrame, shard_lines: DataFrame) -> DataFrame:
    """Return the captured listings that have no valid record in the same shard and unit yet."""
    listings = (
        valid_cards(parse_captures(search_pages, "job_url"))
        .groupBy(*LISTING_KEYS)
        .agg(count("*").alias("sightings"), F.min("captured_at").alias("first_seen_at"))
        .withColumn("file_name", shard_file_name(shard_id()))
    )
    existing = parse_valid_records(shard_lines).select(
        "file_name", unit_id().alias("unit_id"), "job_url"
    )
    unseen = listings.join(existing.distinct(), existing.columns, "left_anti")
    return unseen.select(*LISTING_KEYS, "sightings", "first_seen_at")


def listing_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract one row of raw fields per job card from the captured search pages."""
    pages = parse_captures(read_table(spark, tables_dir, "search_pages"), *CARD_FIELDS)
    return explode_cards(pages).select("capture_id", "card_pos", *CARD_FIELDS)


def listing_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each captured card, returning its search tags and any rejection reason."""
    pages, *catalogue = read_tables(
        spark, tables_dir, "search_pages", "taxonomy", "countries"
    )
    return validate_cards(pages, known_units(*catalogue))


def listing_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert valid cards of known searches to tagged records, without dedup or enrichment."""
    pages, *catalogue = read_tables(
        spark, tables_dir, "search_pages", "taxonomy", "countries"
    )
    cards = valid_cards(
        join_units(parse_captures(pages, *CARD_FIELDS), known_units(*catalogue))
    )
    return flatten_salary(
        cards_to_records(cards).select("capture_id", "card_pos", *RECORD_FIELDS)
    )


def unit_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the first card per URL in each device's search across captures, by offset then time."""
    pages = parse_pages(read_table(spark, tables_dir, "search_pages"), *CARD_FIELDS)
    deduplicated = deduplicate_listings(
        valid_cards(pages), ["start_index", *CAPTURE_ORDER]
    )
    return deduplicated.select(
        *SEARCH_KEYS, "start_index", "capture_id", "card_pos", *CARD_FIELDS
    )


def salary_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the salary text of each card that has one into a minimum, maximum and currency."""
    pages = parse_captures(read_table(spark, tables_dir, "search_pages"), "salary_text")
    cards = explode_cards(pages).filter(col("salary_text").isNotNull())
    salary = parse_salary("salary_text").alias("salary")
    return flatten_salary(cards.select("capture_id", "card_pos", "salary_text", salary))


def seen_exclude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the captured listings not already written by the same device and search."""
    return find_unseen_listings(
        *read_tables(spark, tables_dir, "search_pages", "shard_lines")
    )
