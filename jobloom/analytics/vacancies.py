"""Vacancy analytics: demand with reposts deduplicated, and how long jobs stay open."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from jobloom.analytics.entities import cluster_reposts, resolve_employers
from jobloom.analytics.titles import match_roles
from jobloom.functions.dates import utc_day, valid_date
from jobloom.functions.salary import is_priced, midpoint
from jobloom.operators.countries import normalize_countries
from jobloom.operators.details import get_latest_details_per_posting
from jobloom.operators.keyed import first_per_key, lookup_join
from jobloom.operators.quantiles import exact_quantiles
from jobloom.sources.data_folder import DataFolder
from jobloom.sources.tables import read_table, read_tables

_ROLE_MARKET_COLUMNS = ["country", "role_category", "role_name"]


def deduplicate_vacancies(
    postings: DataFrame,
    taxonomy: DataFrame,
    countries: DataFrame,
    min_yearly_pay: int = 10_000,
) -> DataFrame:
    """Return one row per repost cluster, with its `postings` count.

    Country, role, employer and pay each take the earliest non-null value in the cluster. Amounts
    below `min_yearly_pay` are assumed to be hourly or monthly rates and are treated as null.
    """
    min_amount = col("salary.min_amount")
    max_amount = col("salary.max_amount")
    is_yearly = (
        is_priced() & (min_amount >= min_yearly_pay) & (max_amount >= min_amount)
    )
    pay = struct(midpoint().alias("pay"), "salary.currency")
    posted_date = valid_date("posted_date")
    projected = postings.select(
        "job_url",
        "country",
        "company_name",
        struct(posted_date.isNull(), posted_date, "job_url").alias("order"),
        when(is_yearly, pay).alias("pay"),
    )
    employers = resolve_employers(postings).select("company_name", "employer_name")
    enriched = (
        lookup_join(
            normalize_countries(projected, countries), employers, ["company_name"]
        )
        .join(match_roles(postings, taxonomy), "job_url", "left")
        .join(cluster_reposts(postings), "job_url", "left")
    )

    def first_non_null(value: Column) -> Column:
        return min_by(value, when(value.isNotNull(), col("order")))

    role = when(col("role_name").isNotNull(), struct("role_category", "role_name"))
    vacancies = enriched.groupBy("cluster_url").agg(
        count("*").alias("postings"),
        first_non_null(col("country")).alias("country"),
        first_non_null(role).alias("role"),
        first_non_null(col("employer_name")).alias("employer"),
        first_non_null(col("pay")).alias("pay"),
    )
    return vacancies.select(
        "cluster_url", "postings", "country", "role.*", "employer", "pay.*"
    )


def summarize_vacancies(vacancies: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate demand, employers and median pay (most common currency) per country and role."""
    demand = vacancies.groupBy(*_ROLE_MARKET_COLUMNS).agg(
        count("*").alias("vacancies"),
        F.sum("postings").alias("postings"),
        count_distinct("employer").alias("employers"),
    )
    medians = exact_quantiles(
        vacancies, [*_ROLE_MARKET_COLUMNS, "currency"], "pay", {"median_pay": 0.5}
    )
    top_currency_pay = first_per_key(
        medians, _ROLE_MARKET_COLUMNS, [-col("total"), "currency"]
    )
    demand_with_tier = lookup_join(
        demand, countries.select("country", "tier"), ["country"]
    )
    return lookup_join(demand_with_tier, top_currency_pay, _ROLE_MARKET_COLUMNS).select(
        *_ROLE_MARKET_COLUMNS,
        "tier",
        "vacancies",
        "postings",
        "employers",
        "currency",
        coalesce("total", lit(0)).alias("priced_vacancies"),
        "median_pay",
    )


def publish_market_study(
    postings: DataFrame, taxonomy: DataFrame, countries: DataFrame, output: DataFolder
) -> DataFrame:
    """Overwrite the `vacancies` and `market_study` tables in `output` and return the latter."""
    vacancies = output.replace_table(
        "vacancies", deduplicate_vacancies(postings, taxonomy, countries)
    )
    return output.replace_table(
        "market_study", summarize_vacancies(vacancies, countries)
    )


def count_open_postings(detail_pages: DataFrame) -> DataFrame:
    """Compute the count and mean age of open postings per country on days one opens or closes.

    Each posting becomes two events rather than one row per day, and the window runs over each
    country's daily aggregates.
    """
    postings = get_latest_details_per_posting(
        detail_pages, "country_code", "date_posted", "valid_through"
    )
    valid_postings = postings.filter(
        coalesce("valid_through", "date_posted") >= col("date_posted")
    )
    open_event, close_event = (
        struct(utc_day(timestamp_col).alias("market_day"), lit(delta).alias("change"))
        for timestamp_col, delta in (("date_posted", 1), ("valid_through", -1))
    )
    opening_day = unix_date(utc_day("date_posted")).alias("opening_day")
    daily_changes = (
        valid_postings.select(
            "country_code", opening_day, inline(array(open_event, close_event))
        )
        .dropna(subset="market_day")
        .groupBy("country_code", "market_day")
        .agg(
            count_if(col("change") > 0).alias("opened"),
            count_if(col("change") < 0).alias("closed"),
            F.sum(col("change") * col("opening_day")).alias("opening_days"),
        )
    )
    running_window = Window.partitionBy("country_code").orderBy("market_day")
    open_count = F.sum(col("opened") - col("closed")).over(running_window)
    total_age = open_count * unix_date("market_day") - F.sum("opening_days").over(
        running_window
    )
    metrics = {
        "open_postings": open_count,
        "mean_age_days": try_divide(total_age, open_count),
    }
    return daily_changes.withColumns(metrics).drop("opening_days")


def market_study(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return demand, employers and pay per country and role, with reposts deduplicated."""
    output = DataFolder(spark, report_dir) if report_dir else DataFolder.scratch(spark)
    tables = read_tables(spark, tables_dir, "job_postings", "taxonomy", "countries")
    return publish_market_study(*tables, output)


def open_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count and mean age of open postings per country over time."""
    return count_open_postings(read_table(spark, tables_dir, "detail_pages"))
