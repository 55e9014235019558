"""Build one analysis-ready row per fetched posting, using the best source for each field."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from jobloom.functions.columns import translate_values
from jobloom.functions.dates import utc_day, valid_date
from jobloom.functions.salary import UNIT_TO_PERIOD, parse_exact_pay, annualize
from jobloom.functions.text import blank_to_null
from jobloom.operators.details import get_latest_details
from jobloom.operators.listings import get_latest_cards
from jobloom.sources.data_folder import DataFolder
from jobloom.sources.tables import read_tables

_JSONLD_FIELDS = ("title", "company_name", "industry", "date_posted")
_JSONLD_PAY_FIELDS = ("currency", "pay_min", "pay_max", "pay_unit")
_PAGE_FIELDS = ("industries", "seniority_level", "employment_type", "pay_text")
_CARD_FIELDS = ("job_title", "company_name", "posted_date")


def build_profiles(detail_pages: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Build posting profiles, preferring JSON-LD, then visible page fields, then the search card.

    All pay fields come from a single source, so the currency always matches the amounts.
    """
    details = get_latest_details(
        detail_pages, *_JSONLD_FIELDS, *_JSONLD_PAY_FIELDS, *_PAGE_FIELDS
    )
    cards = get_latest_cards(search_pages, *_CARD_FIELDS).select(
        "job_url", struct(*_CARD_FIELDS).alias("card")
    )
    profiles = (
        details.join(cards, "job_url", "left")
        .withColumn("stated", parse_exact_pay("pay_text"))
        .withColumn("pay", coalesce(_structured_pay(), _stated_pay()))
    )
    return profiles.select(
        "job_url",
        _first_non_blank("title", "card.job_title").alias("job_title"),
        _first_non_blank("company_name", "card.company_name").alias("company_name"),
        _first_non_blank("industry", "industries").alias("industry"),
        _first_non_blank("seniority_level").alias("seniority_level"),
        _first_non_blank("employment_type").alias("employment_type"),
        coalesce(utc_day("date_posted"), valid_date("card.posted_date")).alias(
            "posted_on"
        ),
        "pay.*",
    )


def posting_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profiles of all fetched postings to a table for analysis and return it."""
    profiles = build_profiles(
        *read_tables(spark, tables_dir, "detail_pages", "search_pages")
    )
    return DataFolder.scratch(spark).replace_table("posting_profiles", profiles)


def _first_non_blank(*column_names: str) -> Column:
    return coalesce(*map(blank_to_null, column_names))


def _structured_pay() -> Column:
    currency = col("currency")
    pay_min = col("pay_min")
    pay_max = col("pay_max")
    period = translate_values("pay_unit", UNIT_TO_PERIOD)
    is_complete = (
        currency.isNotNull()
        & pay_min.isNotNull()
        & pay_max.isNotNull()
        & period.isNotNull()
    )
    return when(
        is_complete,
        _pay_struct(
            "jsonld", currency, annualize(pay_min, period), annualize(pay_max, period)
        ),
    )


def _stated_pay() -> Column:
    pay = col("stated")
    annual_pay = _pay_struct(
        "compensation", pay.currency, pay.annual_min, pay.annual_max
    )
    return when(pay.isNotNull(), annual_pay)


def _pay_struct(
    source: str, currency: Column, annual_min: Column, annual_max: Column
) -> Column:
    return struct(
        lit(source).alias("pay_source"),
        currency.alias("currency"),
        annual_min.alias("annual_min"),
        annual_max.alias("annual_max"),
    )
