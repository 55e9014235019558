"""Pay benchmarks, salary outlier detection, and an audit of the salary parsing rule."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, try_divide, when

from jobloom.analytics.facets import or_unknown
from jobloom.functions.columns import evaluate_once
from jobloom.functions.salary import is_priced, midpoint, parse_exact_pay, parse_salary
from jobloom.operators.details import get_latest_details, get_latest_details_per_posting
from jobloom.operators.keyed import broadcast_if_small, lookup_join
from jobloom.operators.listings import get_latest_cards
from jobloom.operators.quantiles import exact_quantiles
from jobloom.schemas import MARKET_KEYS
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_table, read_tables


def benchmark_seniority(detail_pages: DataFrame) -> DataFrame:
    """Compute yearly pay quartiles per currency and seniority level.

    `entry_ratio` is each level's median divided by the entry-level median in the same currency.
    """
    pages = _with_exact_pay(
        get_latest_details_per_posting(detail_pages, "pay_text", "seniority_level")
    )
    yearly_pay = ((col("pay.annual_min") + col("pay.annual_max")) / 2).cast("double")
    quartiles = exact_quantiles(
        pages.select(
            "pay.currency",
            or_unknown("seniority_level"),
            yearly_pay.alias("yearly_pay"),
        ),
        ["currency", "seniority_level"],
        "yearly_pay",
        {"p25": 0.25, "median_pay": 0.5, "p75": 0.75},
    )
    entry_pay = F.max(when(col("seniority_level") == "Entry level", col("median_pay")))
    entry_ratio = try_divide(
        "median_pay", entry_pay.over(Window.partitionBy("currency"))
    )
    return quartiles.withColumnRenamed("total", "postings").withColumn(
        "entry_ratio", entry_ratio
    )


def find_outliers(
    postings: DataFrame, min_postings: int = 8, iqr_factor: float = 1.5
) -> DataFrame:
    """Return postings whose salary midpoint is an outlier for their market and currency.

    Outliers are more than `iqr_factor` interquartile ranges below Q1 or above Q3.
    """
    group_keys = [*MARKET_KEYS, "currency"]
    salaries = postings.filter(is_priced()).select(
        "job_url", *MARKET_KEYS, "salary.currency", midpoint().alias("midpoint")
    )
    quartiles = exact_quantiles(
        salaries, group_keys, "midpoint", {"q1": 0.25, "q3": 0.75}
    )
    eligible_quartiles = checkpoint(
        quartiles.filter(col("total") >= min_postings).drop("total")
    )
    value = col("midpoint")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_factor * (q3 - q1)
    outlier_side = when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    joined = lookup_join(
        salaries, broadcast_if_small(eligible_quartiles), group_keys, "inner"
    )
    return joined.withColumn("side", outlier_side).dropna(subset="side")


def audit_salary_rule(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Compare parsed card salaries with exact detail page pay and count outcomes per currency."""
    cards = get_latest_cards(search_pages, "salary_text")
    cards = cards.withColumn("card", parse_salary("salary_text"))
    card_salary = col("card")
    exact_pay = col("pay")
    amounts_match = (card_salary.min_amount == floor(exact_pay.pay_min)) & (
        card_salary.max_amount == floor(exact_pay.pay_max)
    )
    verdict = (
        when(col("salary_text").isNull(), "no_card_salary")
        .when(card_salary.isNull(), "unparsed")
        .when(card_salary.currency != exact_pay.currency, "wrong_currency")
        .when(~amounts_match, "wrong_amount")
        .when(exact_pay.pay_period != "yr", "not_annual")
        .otherwise("agrees")
    )
    counts = (
        cards.join(
            _with_exact_pay(get_latest_details(detail_pages, "pay_text")), "job_url"
        )
        .groupBy(exact_pay.currency.alias("currency"), verdict.alias("verdict"))
        .agg(count("*").alias("postings"))
    )
    currency_total = F.sum("postings").over(Window.partitionBy("currency"))
    return counts.withColumn("share", col("postings") / currency_total)


def pay_by_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly pay by seniority level within each currency."""
    return benchmark_seniority(read_table(spark, tables_dir, "detail_pages"))


def salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each market's salary outliers, such as hourly rates stored as yearly pay."""
    return find_outliers(read_table(spark, tables_dir, "job_postings"))


def salary_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how often the collectors' lossy salary rule parses pay incorrectly."""
    return audit_salary_rule(
        *read_tables(spark, tables_dir, "search_pages", "detail_pages")
    )


def _with_exact_pay(pages: DataFrame) -> DataFrame:
    parsed = pages.withColumn("pay", evaluate_once(parse_exact_pay("pay_text")))
    return parsed.filter(col("pay").isNotNull())
