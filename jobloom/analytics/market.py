"""Demand metrics for the canonical dataset by market, country tier, employer, week and town."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    log,
    row_number,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from jobloom.functions.columns import share_where
from jobloom.functions.dates import valid_date, week_start
from jobloom.functions.keys import posting_key
from jobloom.functions.locations import town, workplace
from jobloom.functions.salary import is_priced, midpoint
from jobloom.functions.text import blank_to_null, has_words, is_blank, word_key
from jobloom.operators.countries import match_country
from jobloom.operators.keyed import lookup_join
from jobloom.operators.numbering import number_rows
from jobloom.operators.quantiles import exact_quantiles
from jobloom.schemas import MARKET_KEYS
from jobloom.sources.data_folder import DataFolder
from jobloom.sources.tables import read_table, read_tables


def summarize_markets(
    postings: DataFrame, by: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Aggregate posting and company counts, salary coverage and pay per group and currency."""
    group_keys = [*by, "currency"]
    with_pay = postings.withColumn(
        "salary", when(is_priced(), col("salary"))
    ).withColumns({"currency": col("salary.currency"), "midpoint": midpoint()})
    stats = with_pay.groupBy(*group_keys).agg(
        count("*").alias("postings"),
        _count_distinct_companies(),
        F.min("salary.min_amount").alias("min_pay"),
        F.max("salary.max_amount").alias("max_pay"),
    )
    medians = exact_quantiles(with_pay, group_keys, "midpoint", {"median_pay": 0.5})
    window = Window.partitionBy(*by)
    priced_count = when(col("currency").isNotNull(), col("postings")).otherwise(0)
    return lookup_join(stats, medians, group_keys).select(
        *group_keys,
        "postings",
        "companies",
        (F.sum(priced_count).over(window) / F.sum("postings").over(window)).alias(
            "salary_coverage"
        ),
        "min_pay",
        "median_pay",
        "max_pay",
    )


def compare_tiers(postings: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each category's share of a country tier and the ratio to its overall share."""
    tagged = postings.withColumnRenamed("country", "tag")
    counts = (
        match_country(tagged, "tag", countries.select("country", "tier"))
        .filter(col("tier").isNotNull())
        .groupBy("tier", "category")
        .agg(
            count("*").alias("postings"),
            _count_distinct_companies(),
            share_where(is_priced()).alias("priced"),
        )
    )
    total = F.sum("postings")
    tier_share = col("postings") / total.over(Window.partitionBy("tier"))
    overall_share = (
        total.over(Window.partitionBy("category")) / counts.agg(total).scalar()
    )
    return counts.select(
        "tier",
        "category",
        "postings",
        "companies",
        tier_share.alias("share"),
        (tier_share / overall_share).alias("concentration"),
        col("priced").alias("priced_share"),
    )


def correlate_with_gdp(postings: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the log-log correlation and elasticity of posting count against GDP per category."""
    gdp = col("gdp_billions")
    has_valid_gdp = (gdp > 0) & (gdp < float("inf"))
    country_log_gdp = countries.filter(has_valid_gdp).select(
        "country", log(gdp).alias("x")
    )
    points = (
        postings.dropna(subset="category")
        .groupBy(*MARKET_KEYS)
        .count()
        .join(country_log_gdp, "country", "left")
        .withColumn("count", when(col("x").isNotNull(), col("count")))
        .withColumn("y", log("count"))
    )
    can_correlate = (
        (count("x") >= 3) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    )
    covariance = when(can_correlate, covar_pop("x", "y"))
    return points.groupBy("category").agg(
        count("x").alias("countries"),
        coalesce(F.sum("count"), lit(0)).alias("postings"),
        try_divide(covariance, sqrt(var_pop("x") * var_pop("y"))).alias("correlation"),
        try_divide(covariance, var_pop("x")).alias("elasticity"),
    )


def rank_employers(postings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each market's `top_n` employers by distinct postings, with market concentration.

    Concentration is the Herfindahl-Hirschman index: the sum of squared employer shares.
    """
    employer_counts = (
        postings.dropna(subset=MARKET_KEYS)
        .filter(has_words("company_name"))
        .groupBy(*MARKET_KEYS, word_key("company_name").alias("employer"))
        .agg(count_distinct(posting_key()).alias("postings"))
    )
    market_totals = employer_counts.groupBy(*MARKET_KEYS).agg(
        F.sum("postings").alias("total"), F.sum(col("postings") ** 2).alias("squares")
    )
    # Spark applies the rank limit on the map side too, so no task sorts a whole market.
    rank = row_number().over(
        Window.partitionBy(*MARKET_KEYS).orderBy(desc("postings"), "employer")
    )
    top_ranked = employer_counts.withColumn("employer_rank", rank).filter(
        col("employer_rank") <= top_n
    )
    return top_ranked.join(market_totals, list(MARKET_KEYS)).select(
        *MARKET_KEYS,
        "employer_rank",
        "employer",
        "postings",
        (col("postings") / col("total")).alias("share"),
        (col("squares") / col("total") ** 2).alias("market_concentration"),
    )


def compute_weekly_trend(postings: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Count weekly postings per market, zero-filling gaps, and add a moving average and growth."""
    week_window = Window.partitionBy(*MARKET_KEYS).orderBy("week_start")
    counts = (
        postings.select(
            *MARKET_KEYS, week_start(valid_date("posted_date")).alias("week_start")
        )
        .dropna()
        .groupBy(*MARKET_KEYS, "week_start")
        .count()
        .withColumn("gap", datediff(lead("week_start").over(week_window), "week_start"))
    )
    day_offsets = sequence(lit(0), coalesce(col("gap") - 7, lit(0)), lit(7))
    weekly_series = counts.withColumn("days_on", explode(day_offsets)).select(
        *MARKET_KEYS,
        date_add("week_start", "days_on").alias("week_start"),
        when(col("days_on") == 0, col("count")).otherwise(0).alias("postings"),
    )
    return weekly_series.select(
        "*",
        avg("postings")
        .over(week_window.rowsBetween(1 - window_weeks, 0))
        .alias("moving_average"),
        try_divide("postings", lag("postings").over(week_window)).alias("growth_ratio"),
    )


def rank_towns(postings: DataFrame) -> DataFrame:
    """Rank each country's towns by posting count, with their shares of remote and hybrid work."""
    town_stats = (
        postings.filter(col("country").isNotNull() & ~is_blank("location"))
        .groupBy("country", town("location", "country").alias("town"))
        .agg(
            count("*").alias("postings"),
            share_where(workplace("location") == "Remote").alias("remote_share"),
            share_where(workplace("location") == "Hybrid").alias("hybrid_share"),
        )
    )
    town_is_null = col("town").isNull()
    ranked = number_rows(
        town_stats, "rank", [town_is_null, desc("postings"), "town"], by=["country"]
    )
    country_totals = ranked.groupBy("country").agg(F.sum("postings").alias("total"))
    return lookup_join(ranked, country_totals, ["country"], "inner").select(
        "country",
        "town",
        "postings",
        (col("postings") / col("total")).alias("share"),
        "remote_share",
        "hybrid_share",
        when(~town_is_null, col("rank").cast("int")).alias("town_rank"),
    )


def market_stats(
    spark: SparkSession, tables_dir: str, copy: str | None = None
) -> DataFrame:
    """Summarize the canonical dataset by country, category and currency.

    With `copy` set to 'jsonl' or 'csv', `tables_dir` is a data folder and that copy of its
    canonical dataset is read instead of the `job_postings` table.
    """
    if copy:
        return summarize_markets(DataFolder(spark, tables_dir).canonical.read(copy))
    return summarize_markets(read_table(spark, tables_dir, "job_postings"))


def country_tier_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distribution of job categories in each country tier."""
    return compare_tiers(*read_tables(spark, tables_dir, "job_postings", "countries"))


def gdp_demand_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the correlation between posting count and country GDP for each category."""
    return correlate_with_gdp(
        *read_tables(spark, tables_dir, "job_postings", "countries")
    )


def top_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten employers and the market concentration per country and category."""
    return rank_employers(read_table(spark, tables_dir, "job_postings"))


def weekly_posting_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return weekly posting counts per country and category."""
    return compute_weekly_trend(read_table(spark, tables_dir, "job_postings"))


def location_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each country's towns, parsed from free-text locations, by posting count."""
    return rank_towns(read_table(spark, tables_dir, "job_postings"))


def _count_distinct_companies() -> Column:
    return count_distinct(blank_to_null("company_name")).alias("companies")
