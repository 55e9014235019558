"""Evaluate the hype rules and each rule-count threshold against human labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from jobloom.analytics.titles import (
    HYPE_RULES,
    count_titles,
    apply_hype_rules,
    with_title_key,
)
from jobloom.sources.reports import ReportStore
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_tables


def classify_labelled_titles(
    labels: DataFrame, postings: DataFrame, taxonomy: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return the majority-vote `label` and rule predictions per title key, excluding ties."""
    vote_margin = count_if("is_hype") - count_if(~col("is_hype"))
    votes = (
        with_title_key(labels)
        .groupBy("title_key")
        .agg(vote_margin.alias("lead"))
        .filter("lead != 0")
    )
    majority_labels = checkpoint(
        votes.select("title_key", (col("lead") > 0).alias("label"))
    )
    title_counts = majority_labels.join(
        count_titles(postings), "title_key", "left"
    ).fillna({"postings": 0})
    return apply_hype_rules(title_counts, taxonomy, lexicon).join(
        majority_labels, "title_key"
    )


def evaluate_rules(classified_titles: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall per rule and threshold (1 to 5 rules)."""
    is_rare_joke = col("is_joke") & col("rare")
    predictions = {rule: col(rule) for rule in HYPE_RULES} | {
        f"at_least_{threshold}": (col("rules_met") >= threshold) & ~is_rare_joke
        for threshold in range(1, len(HYPE_RULES) + 1)
    }

    def build_confusion_matrix(rule_name: str, prediction: Column) -> Column:
        label = col("label")
        return struct(
            lit(rule_name).alias("rule_name"),
            count_if(prediction & label).alias("hits"),
            count_if(prediction & ~label).alias("false_alarms"),
            count_if(~prediction & label).alias("misses"),
            count_if(~prediction & ~label).alias("correct_passes"),
        )

    counts = classified_titles.agg(
        array(*(build_confusion_matrix(*item) for item in predictions.items())).alias(
            "rules"
        )
    )
    return counts.select(inline("rules")).withColumns(
        {
            "hype_precision": try_divide("hits", col("hits") + col("false_alarms")),
            "hype_recall": try_divide("hits", col("hits") + col("misses")),
        }
    )


def hype_rule_audit(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Evaluate the hype rules against human labels and write a report of misclassified titles."""
    table_names = "title_labels", "job_postings", "taxonomy", "term_lexicon"
    classified_titles = checkpoint(
        classify_labelled_titles(*read_tables(spark, tables_dir, *table_names))
    )
    misclassified = classified_titles.filter(col("is_hype") != col("label"))
    ReportStore(spark, report_dir).write("disputed_titles", misclassified)
    return evaluate_rules(classified_titles)
