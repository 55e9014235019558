"""Demand, pay and co-occurrence analysis of the skills mentioned in job descriptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from jobloom.functions.salary import has_yearly_pay, midpoint
from jobloom.functions.text import is_blank, word_key
from jobloom.operators.itemsets import frequent_itemsets
from jobloom.operators.phrases import find_phrases
from jobloom.operators.quantiles import histogram, quantile, lookup_values_at_positions
from jobloom.schemas import MARKET_KEYS
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_tables


def get_lexicon_skills(lexicon: DataFrame) -> DataFrame:
    """Return the lexicon's distinct skills in their original spelling."""
    return (
        lexicon.filter(col("kind") == "skill")
        .select(col("term").alias("skill"))
        .distinct()
    )


def extract_skill_mentions(postings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per posting and mentioned `skill`, plus one null-skill row per posting.

    Postings with a blank description are excluded.
    """
    with_description = postings.filter(~is_blank("description"))
    return find_phrases(
        with_description.withColumn("description", word_key("description")),
        "description",
        get_lexicon_skills(lexicon).withColumn("phrase", word_key("skill")),
    ).drop("description", "phrase")


def build_skill_baskets(
    postings: DataFrame, lexicon: DataFrame, *extra_cols: str
) -> DataFrame:
    """Collect a sorted `skills` array for each posting that mentions at least one skill."""
    return (
        extract_skill_mentions(postings, lexicon)
        .dropna(subset="skill")
        .groupBy("job_url", *extra_cols)
        .agg(sort_array(collect_list("skill")).alias("skills"))
    )


def count_skills(postings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rank each market's skills by the share of postings with a description that mention them."""
    window = Window.partitionBy(*MARKET_KEYS)
    market_total = F.max(when(col("skill").isNull(), col("postings"))).over(window)
    return (
        extract_skill_mentions(postings, lexicon)
        .groupBy(*MARKET_KEYS, "skill")
        .agg(count("*").alias("postings"))
        .withColumn("share", col("postings") / market_total)
        .dropna(subset="skill")
        .withColumn(
            "skill_rank", row_number().over(window.orderBy(desc("postings"), "skill"))
        )
    )


def compare_skill_pay(
    postings: DataFrame, lexicon: DataFrame, min_postings: int = 3
) -> DataFrame:
    """Compare median yearly pay with and without each skill, per market and currency.

    Postings without a skill are never enumerated, as that would need a cross join of postings and
    skills. Instead, the k-th lowest of them is looked up in the whole market's pay order, at
    position k plus the number of preceding postings that have the skill.
    """
    group_keys = [*MARKET_KEYS, "currency"]
    with_pay = postings.filter(has_yearly_pay()).dropna(subset=MARKET_KEYS)
    with_pay = with_pay.select(
        *MARKET_KEYS, "salary.currency", midpoint().alias("pay"), "description"
    )
    pay_hist = checkpoint(
        histogram(
            extract_skill_mentions(with_pay, lexicon), [*group_keys, "skill"], "pay"
        )
    )
    market_hist = pay_hist.filter(col("skill").isNull()).drop("skill")
    market_counts = market_hist.select(
        *group_keys, "pay", struct("before", "total").alias("all")
    )

    count_without = col("postings_without")
    preceding_without = col("all.before") - col("before")
    median_positions = (
        k + F.sum(when(preceding_without <= k, col("copies")).otherwise(0))
        for k in (floor((count_without - 1) / 2), floor(count_without / 2))
    )
    skill_stats = (
        pay_hist.dropna(subset="skill")
        .join(market_counts, [*group_keys, "pay"])
        .withColumn("postings_without", col("all.total") - col("total"))
        .filter(least("total", count_without) >= min_postings)
        .groupBy(
            *group_keys, "skill", col("total").alias("postings_with"), count_without
        )
        .agg(
            quantile("pay", 0.5).alias("median_with"),
            array(*median_positions).alias("middle"),
        )
    )
    lookup_positions = skill_stats.withColumn("position", explode("middle"))
    return (
        lookup_values_at_positions(lookup_positions, market_hist, group_keys, "pay")
        .groupBy(
            *group_keys, "skill", "postings_with", "postings_without", "median_with"
        )
        .agg(avg("pay").alias("median_without"))
        .withColumn("pay_ratio", col("median_with") / col("median_without"))
    )


def mine_pair_rules(
    baskets: DataFrame, min_postings: int = 3, min_confidence: float = 0.25
) -> DataFrame:
    """Mine association rules between pairs of skills from the output of `build_skill_baskets`.

    Identical baskets are pre-aggregated, and basket size is bounded by the size of the lexicon.
    """
    basket_counts = checkpoint(baskets.groupBy("skills").count())
    total = basket_counts.agg(F.sum("count")).scalar()
    antecedents = basket_counts.withColumn("antecedent", explode("skills"))
    skill_counts = antecedents.groupBy("antecedent").sum("count")
    confidence = col("postings") / col("with_antecedent")
    other_skills = array_remove("skills", col("antecedent"))
    return (
        antecedents.withColumn("consequent", explode(other_skills))
        .groupBy("antecedent", "consequent")
        .agg(F.sum("count").alias("postings"))
        .join(skill_counts.toDF("antecedent", "with_antecedent"), "antecedent")
        .join(skill_counts.toDF("consequent", "with_consequent"), "consequent")
        .filter((col("postings") >= min_postings) & (confidence >= min_confidence))
        .select(
            "antecedent",
            "consequent",
            "postings",
            (col("postings") / total).alias("support"),
            confidence.alias("confidence"),
            (confidence / (col("with_consequent") / total)).alias("lift"),
        )
    )


def mine_skill_sets(
    baskets: DataFrame, min_postings: int = 3, min_support: float = 0.02
) -> DataFrame:
    """Mine frequent itemsets of two or more skills per category.

    `baskets` is the output of `build_skill_baskets` and must include a `category` column.
    """
    itemsets = frequent_itemsets(
        baskets, ["category"], "skills", min_postings, min_support
    )
    return itemsets.filter(size("itemset") >= 2).select(
        "category",
        array_join("itemset", " + ").alias("skills"),
        size("itemset").alias("set_size"),
        col("count").alias("postings"),
        "support",
    )


def skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the postings that mention each skill, per country and category."""
    return count_skills(*read_tables(spark, tables_dir, "job_postings", "term_lexicon"))


def skill_pay_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare pay between postings that mention a skill and those that don't."""
    return compare_skill_pay(
        *read_tables(spark, tables_dir, "job_postings", "term_lexicon")
    )


def skill_pair_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return association rules between pairs of skills, with support, confidence and lift."""
    postings, lexicon = read_tables(spark, tables_dir, "job_postings", "term_lexicon")
    return mine_pair_rules(build_skill_baskets(postings, lexicon))


def frequent_skill_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sets of skills that frequently co-occur within each category."""
    postings, lexicon = read_tables(spark, tables_dir, "job_postings", "term_lexicon")
    return mine_skill_sets(
        build_skill_baskets(postings.dropna(subset="category"), lexicon, "category")
    )
