"""Approximate aggregates over the canonical dataset and the unmerged shards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from jobloom.analytics.titles import count_titles
from jobloom.functions.keys import posting_key
from jobloom.functions.salary import is_priced, midpoint
from jobloom.functions.text import blank_to_null
from jobloom.operators.records import union_sources
from jobloom.schemas import MARKET_KEYS
from jobloom.sources.tables import read_table, read_tables

# 2**14 registers give a standard error of about 0.8%, with exact counts at low cardinality.
_HLL_LG_CONFIG_K = 14


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct postings and companies per market, per country and overall, within 5%.

    A single pass builds HyperLogLog sketches per market, which are then merged for the totals.
    """

    def estimate_cardinality(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(
            f"approx_{sketch_col}"
        )

    market_sketches = (
        records.dropna(subset=[*MARKET_KEYS, "job_url"])
        .groupBy(*MARKET_KEYS)
        .agg(
            count("*").alias("records"),
            # Hash the key first because HLL sketches ignore empty strings.
            hll_sketch_agg(xxhash64(posting_key()), _HLL_LG_CONFIG_K).alias("postings"),
            hll_sketch_agg(blank_to_null("company_name"), _HLL_LG_CONFIG_K).alias(
                "companies"
            ),
        )
    )
    return market_sketches.rollup(*MARKET_KEYS).agg(
        F.sum("records").alias("records"),
        estimate_cardinality("postings"),
        estimate_cardinality("companies"),
    )


def estimate_pay_quantiles(postings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p10, p50 and p90 pay per country and currency, by role and across all roles."""
    group_keys = ["country", "currency", "keyword"]
    postings_with_pay = (
        postings.filter(is_priced())
        .select("country", "salary.currency", "keyword", midpoint().alias("pay"))
        .dropna()
    )
    quantiles = percentile_approx("pay", [0.1, 0.5, 0.9], round(1 / rank_error))
    return postings_with_pay.groupingSets(
        [group_keys, group_keys[:2]], *group_keys
    ).agg(
        count("*").alias("postings"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p10", "p50", "p90"))
        ),
    )


def find_frequent_titles(records: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return titles that account for at least `min_share` of the records with a title.

    Counts are guaranteed to within half of `min_share`. This implementation is exact, because a
    task's partial aggregates are barely larger than a sketch of that accuracy would be.
    """
    title_counts = count_titles(records).withColumnRenamed("postings", "approx_records")
    with_total = title_counts.withColumn(
        "total_records", title_counts.agg(F.sum("approx_records")).scalar()
    )
    return with_total.filter(col("approx_records") / col("total_records") >= min_share)


def approx_distinct_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct postings and employers across all sources, without requiring a merge."""
    return estimate_distinct_counts(_read_all_records(spark, tables_dir))


def approx_pay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate quantiles of stored pay by country, role and currency."""
    return estimate_pay_quantiles(read_table(spark, tables_dir, "job_postings"))


def approx_frequent_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the most frequent job titles across all sources."""
    return find_frequent_titles(_read_all_records(spark, tables_dir))


def _read_all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_sources(*read_tables(spark, tables_dir, "job_postings", "shard_lines"))
