"""Data quality: field completeness, corrupt shards, merge conflicts and page layout drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from jobloom.functions.columns import digest
from jobloom.functions.dates import utc_day, valid_date
from jobloom.functions.salary import is_priced
from jobloom.functions.text import is_blank
from jobloom.operators.details import filter_successful_captures, parse_details
from jobloom.operators.keyed import lookup_join
from jobloom.operators.records import (
    CANONICAL,
    flatten_salary,
    merge_order,
    parse_lines,
    union_valid_sources,
)
from jobloom.schemas import RECORD_FIELDS
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_table, read_tables


def profile_fields(postings: DataFrame) -> DataFrame:
    """Count null, blank and malformed values per country and field in a single pass."""
    fields = [name for name in RECORD_FIELDS if name not in ("country", "job_url")]
    profiles = postings.groupBy("country").agg(
        count("*").alias("postings"),
        array(*map(_count_quality_issues, fields)).alias("fields"),
    )
    usable_count = (
        col("postings") - col("null_rows") - col("blank_rows") - col("malformed_rows")
    )
    field_stats = profiles.select("country", "postings", inline("fields"))
    return field_stats.select(
        "country",
        "field",
        "postings",
        "null_rows",
        "blank_rows",
        "malformed_rows",
        (usable_count / col("postings")).alias("usable_share"),
    )


def compute_markup_coverage(
    detail_pages: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Compute the daily share of pages that contain each extracted element.

    `prior_share` is the same metric over the preceding `lookback_days` days.
    """
    presence_checks = {
        "description": col("description").isNotNull(),
        "estimate": col("salary_text").isNotNull(),
        "compensation": col("pay_text").isNotNull(),
        "criteria": col("items") > 0,
        "jobposting": col("has_job_posting"),
    }
    fields = ("description", "salary_text", "pay_text", "items", "has_job_posting")
    captures = parse_details(filter_successful_captures(detail_pages), *fields).select(
        "capture_id",
        utc_day("captured_at").alias("capture_day"),
        *(is_present.alias(element) for element, is_present in presence_checks.items()),
    )
    daily_counts = (
        captures.distinct()
        .groupBy("capture_day")
        .agg(
            count("*").alias("pages"),
            *(count_if(name).alias(name) for name in presence_checks),
        )
        .unpivot(["capture_day", "pages"], list(presence_checks), "element", "present")
    )
    day_window = Window.partitionBy("element").orderBy(unix_date("capture_day"))
    lookback = day_window.rangeBetween(-lookback_days, -1)
    return daily_counts.select(
        "capture_day",
        "element",
        "pages",
        "present",
        (col("present") / col("pages")).alias("share"),
        (F.sum("present").over(lookback) / F.sum("pages").over(lookback)).alias(
            "prior_share"
        ),
    )


def inspect_shards(shard_lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Report each shard file's corrupt lines, rows retained by a merge and URLs lost if skipped."""
    parsed = parse_lines(shard_lines)
    lines = checkpoint(parsed.select("file_name", "line_no", "line_status", "job_url"))
    good, blank, bad = (
        col("line_status") == status for status in ("good", "blank", "bad")
    )
    file_stats = lines.groupBy("file_name").agg(
        when(bool_or(bad), "skipped").otherwise("loaded").alias("status"),
        count("*").alias("total_lines"),
        count_if(blank).alias("blank_lines"),
        count_if(bad).alias("bad_lines"),
        F.min(when(bad, col("line_no"))).alias("first_bad_line"),
        when(bool_or(bad), 0).otherwise(count_if(good)).alias("rows_loaded"),
    )
    records = lookup_join(
        lines.filter(good),
        file_stats.select("file_name", "status"),
        ["file_name"],
        "inner",
    )
    loaded_urls = records.filter("status = 'loaded'").selectExpr(
        "job_url", "file_name AS source"
    )
    retained_urls = (
        loaded_urls.unionByName(
            postings.select("job_url", lit(CANONICAL).alias("source"))
        )
        .groupBy("job_url")
        .agg(min_by("source", struct(*merge_order())).alias("file_name"))
    )
    skipped_urls = (
        records.filter("status = 'skipped'")
        .select("file_name", "job_url")
        .dropna()
        .distinct()
    )
    lost_urls = skipped_urls.join(retained_urls, "job_url", "left_anti")
    for urls, count_col in ((retained_urls, "rows_kept"), (lost_urls, "urls_lost")):
        counts = urls.groupBy("file_name").agg(count("*").alias(count_col))
        file_stats = file_stats.join(counts, "file_name", "left").fillna({count_col: 0})
    return file_stats


def find_conflicts(records: DataFrame) -> DataFrame:
    """Find URLs with conflicting records and flag the fields lost by deduplication.

    `records` is the output of `union_sources`. Deduplication keeps the first record in merge order.
    """
    flattened = flatten_salary(records.dropna(subset="job_url"))
    value_cols = [
        name
        for name in flattened.columns
        if name not in ("source", "line_no", "job_url")
    ]
    presence_checks = {
        "description": ~is_blank("description"),
        "tags": ~is_blank("keyword"),
        "salary": col("min_amount").isNotNull(),
    }
    variants = flattened.groupBy(
        "job_url",
        "source",
        digest(*value_cols).alias("variant"),
        *(
            is_present.alias(f"has_{name}")
            for name, is_present in presence_checks.items()
        ),
    ).agg(count("*").alias("copies"), F.min("line_no").alias("line_no"))
    retained = F.min(
        struct(*merge_order("line_no"), *(f"has_{name}" for name in presence_checks))
    )
    loss_flags = (
        (bool_or(f"has_{name}") & ~retained[f"has_{name}"]).alias(f"loses_{name}")
        for name in presence_checks
    )
    return (
        variants.groupBy("job_url")
        .agg(
            F.sum("copies").alias("records"),
            count_distinct("variant").alias("variants"),
            count_distinct("source").alias("sources"),
            retained["source"].alias("winner_source"),
            *loss_flags,
        )
        .filter(col("variants") > 1)
    )


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report null, blank and malformed counts for each canonical dataset field, by country."""
    return profile_fields(read_table(spark, tables_dir, "job_postings"))


def markup_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the daily coverage of each detail page element, to detect layout changes."""
    return compute_markup_coverage(read_table(spark, tables_dir, "detail_pages"))


def shard_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each shard file's load status and the number of rows it contributes to a merge."""
    return inspect_shards(
        *read_tables(spark, tables_dir, "shard_lines", "job_postings")
    )


def merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report URLs whose records conflict across sources and the fields lost by deduplication."""
    postings, lines = read_tables(spark, tables_dir, "job_postings", "shard_lines")
    return find_conflicts(union_valid_sources(postings, lines))


def _count_quality_issues(field: str) -> Column:
    value = col(field)
    if field == "salary":
        null = (
            value.min_amount.isNull()
            & value.max_amount.isNull()
            & value.currency.isNull()
        )
        blank = lit(False)
        malformed = ~null & (~is_priced() | (value.min_amount > value.max_amount))
    else:
        null = value.isNull()
        blank = value.isNotNull() & is_blank(value)
        malformed = (
            lit(field == "posted_date") & ~is_blank(value) & valid_date(value).isNull()
        )
    return struct(
        lit(field).alias("field"),
        count_if(null).alias("null_rows"),
        count_if(blank).alias("blank_rows"),
        count_if(malformed).alias("malformed_rows"),
    )
