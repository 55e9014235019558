"""Backfill missing values in the stored canonical dataset from pages captured later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct

from jobloom.functions.keys import posting_key, unit_tags
from jobloom.operators.details import enrich_records, extract_enrichments
from jobloom.operators.keyed import lookup_join, bloom_filter_include
from jobloom.operators.listings import join_units, parse_pages, valid_cards
from jobloom.operators.records import flatten_salary
from jobloom.operators.units import known_units
from jobloom.schemas import CAPTURE_ORDER, TAG_COLUMNS
from jobloom.sources.data_folder import DataFolder
from jobloom.sources.datasets import RecordDataset
from jobloom.sources.tables import read_table, read_tables


def refresh_details(postings: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Enrich postings from their detail pages, adding `description_changed` and `salary_changed`."""
    fields = ("description", "salary")
    with_snapshot = postings.withColumn("stored", struct(*fields))
    change_flags = {
        f"{name}_changed": ~col(name).eqNullSafe(col("stored")[name]) for name in fields
    }
    return (
        enrich_records(with_snapshot, extract_enrichments(detail_pages))
        .withColumns(change_flags)
        .drop("stored")
    )


def backfill_tags(
    postings: DataFrame, parsed_pages: DataFrame, units: DataFrame
) -> DataFrame:
    """Backfill fully untagged postings with the tags of the first known search that returned them.

    Adds an `untagged` flag. Untagged rows also get that search's `capture_id`, and
    `candidate_units`, the number of units that returned the posting under any of its URLs.
    """
    join_keys = {
        "posting_key": posting_key(),
        "untagged": coalesce(*TAG_COLUMNS).isNull(),
    }
    keyed_postings = postings.withColumns(join_keys)
    cards = valid_cards(join_units(parsed_pages, units)).withColumn(
        "posting_key", posting_key()
    )
    first_matches = (
        bloom_filter_include(
            cards, keyed_postings.filter("untagged").select("posting_key")
        )
        .groupBy("posting_key")
        .agg(
            F.min(struct(*CAPTURE_ORDER, "unit_id")).alias("first"),
            count_distinct("unit_id").alias("candidate_units"),
        )
        .select("posting_key", "first.capture_id", "first.unit_id", "candidate_units")
        .withColumn("untagged", lit(True))
    )
    return (
        lookup_join(keyed_postings, first_matches, list(join_keys))
        .withColumns(
            {tag: coalesce(tag, fallback) for tag, fallback in unit_tags().items()}
        )
        .fillna({"candidate_units": 0})
        .drop("posting_key", "unit_id")
    )


def enrich_dataset(dataset: RecordDataset, detail_pages: DataFrame) -> DataFrame:
    """Apply `refresh_details`, publish a new dataset version, and return its rows."""
    return dataset.replace(refresh_details(dataset.read(), detail_pages))


def backfill_dataset(
    dataset: RecordDataset, search_pages: DataFrame, units: DataFrame
) -> DataFrame:
    """Apply `backfill_tags`, publish a new version, and return the previously untagged rows."""
    tagged = backfill_tags(dataset.read(), parse_pages(search_pages, "job_url"), units)
    return dataset.replace(tagged).filter("untagged")


def detail_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each posting's description and salary after enrichment from the detail pages."""
    pages = read_table(spark, tables_dir, "detail_pages")
    enriched = enrich_dataset(_stored_postings(spark, tables_dir), pages)
    return flatten_salary(
        enriched.select(
            "job_url", "description", "salary", "description_changed", "salary_changed"
        )
    )


def tag_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the previously untagged postings with tags backfilled from the search pages."""
    pages, *reference_tables = read_tables(
        spark, tables_dir, "search_pages", "taxonomy", "countries"
    )
    backfilled = backfill_dataset(
        _stored_postings(spark, tables_dir), pages, known_units(*reference_tables)
    )
    return backfilled.select("job_url", *TAG_COLUMNS, "capture_id", "candidate_units")


def _stored_postings(spark: SparkSession, tables_dir: str) -> RecordDataset:
    dataset = DataFolder.scratch(spark).canonical
    dataset.adopt(read_table(spark, tables_dir, "job_postings"))
    return dataset
