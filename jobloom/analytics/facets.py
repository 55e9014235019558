"""Filter and aggregate postings by detail-page facets: level, job type, requirements, location."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    inline,
    lit,
    lower,
    pmod,
    struct,
    when,
)

from jobloom.functions.columns import translate_values
from jobloom.functions.dates import utc_day, valid_date
from jobloom.functions.locations import workplace
from jobloom.functions.text import blank_to_null, empty_to_null
from jobloom.operators.details import get_latest_details, get_latest_details_per_posting
from jobloom.operators.keyed import lookup_join
from jobloom.operators.listings import get_latest_cards
from jobloom.sources.tables import read_table, read_tables

# The job board's filter codes for experience level, job type and workplace type.
EXPERIENCE_CODES = {
    "Internship": 1,
    "Entry level": 2,
    "Associate": 3,
    "Mid-Senior level": 4,
    "Director": 5,
    "Executive": 6,
}
JOB_TYPE_CODES = {"Full-time": "F", "Part-time": "P", "Contract": "C"}
WORKPLACE_CODES = {"On-site": 1, "Remote": 2, "Hybrid": 3}


def or_unknown(criterion: str) -> Column:
    """Replace null or empty values in the `criterion` column with 'Unknown', keeping its name."""
    return coalesce(empty_to_null(criterion), lit("Unknown")).alias(criterion)


def extract_listing_facets(
    search_pages: DataFrame, detail_pages: DataFrame
) -> DataFrame:
    """Return each listed URL with its facet codes and its `age_days` when last seen."""
    cards = get_latest_cards(
        search_pages, "job_title", "company_name", "location", "posted_date"
    )
    criteria = get_latest_details(detail_pages, "seniority_level", "employment_type")
    posted_on = valid_date("posted_date")
    return cards.join(criteria, "job_url", "left").select(
        "job_url",
        "job_title",
        "company_name",
        posted_on.alias("posted_on"),
        _lookup_facet_code(col("seniority_level"), EXPERIENCE_CODES).alias(
            "experience"
        ),
        _lookup_facet_code(col("employment_type"), JOB_TYPE_CODES).alias("job_type"),
        _lookup_facet_code(workplace("location"), WORKPLACE_CODES).alias("workplace"),
        datediff(utc_day("captured_at"), posted_on).alias("age_days"),
    )


def filter_by_facets(
    listings: DataFrame,
    posted_within_days: int | None = None,
    experience: Collection[int] | None = None,
    job_type: Collection[str] | None = None,
    workplace_type: Collection[int] | None = None,
) -> DataFrame:
    """Filter `extract_listing_facets` output by all given facets. Unknown values never match."""
    if posted_within_days is not None:
        listings = listings.filter(col("age_days").between(0, posted_within_days))
    facet_filters = {
        "experience": experience,
        "job_type": job_type,
        "workplace": workplace_type,
    }
    for facet, codes in facet_filters.items():
        if codes is not None:
            listings = listings.filter(col(facet).isin(*codes))
    return listings


def count_facets(detail_pages: DataFrame) -> DataFrame:
    """Count postings over a cube of three facets. A null facet marks a subtotal row."""
    facets = ("seniority_level", "employment_type", "industries")
    pages = get_latest_details_per_posting(detail_pages, *facets)
    base_counts = pages.groupBy(*map(or_unknown, facets)).count()
    return base_counts.cube(*facets).agg(F.sum("count").alias("postings"))


def compare_requirements(detail_pages: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate posting counts and required experience by country tier and required education."""
    pages = get_latest_details_per_posting(
        detail_pages, "country_code", "education", "experience_months"
    )
    tiers = (
        countries.select(col("iso_code").alias("country_code"), "tier")
        .dropna()
        .distinct()
    )
    education = coalesce(blank_to_null("education"), lit("unstated"))
    months = when(col("experience_months") >= 0, col("experience_months"))
    counts = (
        lookup_join(pages, tiers, ["country_code"], "inner")
        .groupBy("tier", education.alias("education"))
        .agg(
            count("*").alias("postings"),
            count(months).alias("with_experience"),
            avg(months).alias("mean_months"),
            avg((months <= 12).cast("int")).alias("entry_share"),
        )
    )
    share = col("postings") / F.sum("postings").over(Window.partitionBy("tier"))
    experience_cols = ("with_experience", "mean_months", "entry_share")
    return counts.select(
        "tier", "education", "postings", share.alias("share"), *experience_cols
    )


def find_hotspots(detail_pages: DataFrame) -> DataFrame:
    """Count postings per one-degree grid cell and its 3x3 neighbourhood, and flag local maxima."""
    cell_counts = (
        get_latest_details_per_posting(detail_pages, "latitude", "longitude")
        .filter(col("latitude").between(-90, 90) & col("longitude").between(-180, 180))
        .groupBy(
            floor("latitude").alias("lat"),
            _wrap_longitude(floor("longitude")).alias("lon"),
        )
        .count()
    )
    # Fan out each cell's posting count to the cell itself and its eight neighbours.
    offsets = [
        (lat_offset, lon_offset)
        for lat_offset in (-1, 0, 1)
        for lon_offset in (-1, 0, 1)
    ]
    target_cells = (
        struct(
            (col("lat") + lat_offset).cast("int").alias("lat_cell"),
            _wrap_longitude(col("lon") + lon_offset).cast("int").alias("lon_cell"),
            lit(lat_offset == lon_offset == 0).alias("own"),
        )
        for lat_offset, lon_offset in offsets
    )
    centre_count = F.max(when(col("own"), col("count")))
    return (
        cell_counts.select("count", inline(array(*target_cells)))
        .groupBy("lat_cell", "lon_cell")
        .agg(
            centre_count.alias("postings"),
            F.sum("count").alias("area_postings"),
            (centre_count == F.max("count")).alias("is_peak"),
        )
        .filter(col("postings").isNotNull())
    )


def facet_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remote or hybrid full-time and contract jobs of the past week, entry to mid-senior level."""
    listings = extract_listing_facets(
        *read_tables(spark, tables_dir, "search_pages", "detail_pages")
    )
    return filter_by_facets(
        listings,
        posted_within_days=7,
        experience=(2, 3, 4),
        job_type=("F", "C"),
        workplace_type=(2, 3),
    ).drop("age_days")


def facet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched postings by seniority, employment type and industry, with all subtotals."""
    return count_facets(read_table(spark, tables_dir, "detail_pages"))


def requirements_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise education and experience requirements by country tier."""
    return compare_requirements(
        *read_tables(spark, tables_dir, "detail_pages", "countries")
    )


def hiring_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count fetched postings on a one-degree grid and flag local hiring peaks."""
    return find_hotspots(read_table(spark, tables_dir, "detail_pages"))


def _lookup_facet_code(value: Column, codes: dict) -> Column:
    return translate_values(
        lower(value), {name.lower(): code for name, code in codes.items()}
    )


def _wrap_longitude(longitude: Column) -> Column:
    return pmod(longitude + 180, lit(360)) - 180
