"""Plan collector runs: validate their flags and list the searches assigned to each run.

All requests are processed in one pass, and an invalid request never affects the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    posexplode,
    size,
    when,
)

from jobloom.functions.keys import shard_id, unit_id
from jobloom.functions.text import empty_to_null
from jobloom.operators.countries import resolve_countries
from jobloom.operators.keyed import lookup_join, repartition_for_fanout
from jobloom.operators.units import (
    is_selected,
    collect_job_list,
    assign_slice,
    unit_index,
)
from jobloom.schemas import SEARCH_KEYS
from jobloom.sources.reports import ReportStore
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_table, read_tables


def validate_requests(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `status`, `countries` and `shard_id` to each request, and default a missing `device_id`."""
    device_no = col("device_no")
    device_count = col("device_count")
    status = (
        when(device_no.isNull() != device_count.isNull(), "unpaired")
        .when(device_no.isNotNull() & (col("countries_spec") != ""), "conflict")
        .when(size("unknown_countries") > 0, "unknown_country")
        .when(~device_no.between(1, device_count), "bad_split")
        .otherwise("ok")
    )
    derived_id = when(device_no != 0, concat(lit("dev"), device_no.cast("string")))
    device_id = coalesce(empty_to_null("device_id"), derived_id, lit("local"))
    return resolve_countries(requests, countries).withColumns(
        {"status": status, "device_id": device_id, "shard_id": shard_id(device_id)}
    )


def run_units(
    validated_requests: DataFrame, taxonomy: DataFrame, match_substring: bool = False
) -> DataFrame:
    """Expand each valid run into its full unit matrix, flagging its assigned units as `owned`.

    A run with a slice number owns that slice regardless of its categories, matching the collectors'
    logic. Any other run owns the units of its requested categories, matched by full name or, with
    `match_substring`, by substring.
    """
    jobs = (
        repartition_for_fanout(
            validated_requests.filter(col("status") == "ok"), "run_id"
        )
        .withColumn("jobs", collect_job_list(taxonomy).scalar())
        .select("*", posexplode("jobs").alias("job_idx", "job"))
        .select("*", "job.*")
        .withColumn(
            "selected", is_selected("category", col("categories_spec"), match_substring)
        )
    )
    units = jobs.select("*", posexplode("countries").alias("country_pos", "country"))
    in_slice = assign_slice(col("device_count")) == col("device_no")
    return units.withColumn("unit_idx", unit_index()).select(
        "run_id",
        "unit_idx",
        "device_id",
        unit_id().alias("unit_id"),
        "override_checkpoint",
        coalesce(in_slice, "selected").alias("owned"),
    )


def plan_runs(units: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the owned rows of `run_units`, each with its starting offset."""
    saved_offset = when(~col("override_checkpoint"), col("next_start"))
    return lookup_join(units.filter("owned"), cursors, SEARCH_KEYS).select(
        "run_id",
        "unit_idx",
        *SEARCH_KEYS,
        coalesce(saved_offset, lit(0)).alias("start_index")
    )


def count_run_units(
    validated_requests: DataFrame, taxonomy: DataFrame, match_substring: bool = False
) -> DataFrame:
    """Count each valid run's owned and total units without expanding the `run_units` matrix."""
    country_count = size("countries").cast("bigint")
    total_count = size("jobs") * country_count
    slice_size = floor((total_count - col("device_no")) / col("device_count")) + 1
    selected_jobs = F.filter(
        "jobs",
        lambda job: is_selected(
            job["category"], col("categories_spec"), match_substring
        ),
    )
    owned_count = coalesce(slice_size, size(selected_jobs) * country_count)
    return (
        validated_requests.filter(col("status") == "ok")
        .withColumn("jobs", collect_job_list(taxonomy).scalar())
        .select(
            "run_id",
            "device_id",
            owned_count.alias("units_owned"),
            total_count.alias("units_total"),
        )
    )


def run_request_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run request's validation status and its target device and shard."""
    return _load_validated_requests(spark, tables_dir).select(
        "run_id", "status", "device_id", "shard_id"
    )


def country_resolve(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return each run's countries in order, reporting and excluding runs with an unknown country."""
    runs = _load_validated_requests(spark, tables_dir)
    has_unknown_country = size("unknown_countries") > 0
    rejected_runs = runs.filter(has_unknown_country).select(
        "run_id", "unknown_countries"
    )
    ReportStore(spark, report_dir).write("refused_runs", rejected_runs)
    exploded_countries = posexplode("countries").alias("country_pos", "country")
    return runs.filter(~has_unknown_country).select("run_id", exploded_countries)


def run_plan(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return each valid run's searches and resume offsets, and write a report of unit counts."""
    validated_requests = checkpoint(_load_validated_requests(spark, tables_dir))
    taxonomy, cursors = read_tables(spark, tables_dir, "taxonomy", "saved_cursors")
    ReportStore(spark, report_dir).write(
        "run_units", count_run_units(validated_requests, taxonomy)
    )
    return plan_runs(run_units(validated_requests, taxonomy), cursors)


def run_unit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the owned and total search counts for each valid run."""
    return count_run_units(
        _load_validated_requests(spark, tables_dir),
        read_table(spark, tables_dir, "taxonomy"),
    )


def _load_validated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_requests(
        *read_tables(spark, tables_dir, "run_requests", "countries")
    )
