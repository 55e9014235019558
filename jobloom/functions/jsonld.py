"""Parsing of the schema.org JobPosting JSON-LD block embedded in detail pages.

The block is parsed into Spark's variant type, which preserves each value's JSON type. A value of
the wrong type therefore becomes null without being coerced or affecting other fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from jobloom.functions.columns import ColumnOrName
from jobloom.functions.dates import iso_instant
from jobloom.functions.salary import MONEY

# Column name -> (JSON path, Spark type).
JOB_POSTING_FIELDS = {
    "title": ("title", "string"),
    "company_name": ("hiringOrganization.name", "string"),
    "industry": ("industry", "string"),
    "employment_code": ("employmentType", "string"),
    "date_posted": ("datePosted", "timestamp"),
    "valid_through": ("validThrough", "timestamp"),
    "country_code": ("jobLocation.address.addressCountry", "string"),
    "region": ("jobLocation.address.addressRegion", "string"),
    "locality": ("jobLocation.address.addressLocality", "string"),
    "latitude": ("jobLocation.latitude", "double"),
    "longitude": ("jobLocation.longitude", "double"),
    "education": ("educationRequirements.credentialCategory", "string"),
    "experience_months": ("experienceRequirements.monthsOfExperience", "int"),
    "currency": ("baseSalary.currency", "string"),
    "pay_min": ("baseSalary.value.minValue", MONEY),
    "pay_max": ("baseSalary.value.maxValue", MONEY),
    "pay_unit": ("baseSalary.value.unitText", "string"),
    "escaped_description": ("description", "string"),
}


def job_posting(scripts: ColumnOrName) -> Column:
    """Return the first JobPosting, top-level or in an array, from a page's well-formed scripts."""
    values = flatten(transform(transform(scripts, _parse_wrapped), _top_level_values))
    postings = F.filter(
        values,
        lambda value: try_variant_get(value, '$["@type"]', "string") == "JobPosting",
    )
    return get(postings, 0)


def job_posting_field(posting: ColumnOrName, name: str) -> Column:
    """Extract a `JOB_POSTING_FIELDS` field; null if missing, of the wrong type or out of range."""
    path, spark_type = JOB_POSTING_FIELDS[name]
    value = try_variant_get(posting, f"$.{path}", "variant")
    json_type = schema_of_variant(value)
    if spark_type in ("string", "timestamp"):
        text = when(json_type == "STRING", value.cast("string"))
        return iso_instant(text) if spark_type == "timestamp" else text
    number = value.try_cast(spark_type)
    is_valid = json_type == "BIGINT"
    if spark_type != "int":
        is_finite = F.abs(value.try_cast("double")) < float("inf")
        is_valid = (
            is_valid
            | json_type.startswith("DECIMAL")
            | ((json_type == "DOUBLE") & is_finite)
        )
    return when(is_valid, number)


def _parse_wrapped(script: Column) -> Column:
    # Spark stops parsing after one complete value. Wrap it with a sentinel to detect trailing data.
    return try_parse_json(concat(lit("["), script, lit(',"end"]')))


def _top_level_values(wrapped: Column) -> Column:
    is_well_formed = try_variant_get(wrapped, "$[1]", "string") == "end"
    values = coalesce(
        try_variant_get(wrapped, "$[0]", "array<variant>"),
        array(try_variant_get(wrapped, "$[0]", "variant")),
    )
    return when(is_well_formed, values).otherwise(array())
