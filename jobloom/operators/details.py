"""Extract descriptions, pay, criteria and structured data from captured detail pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, get, lower, when

from jobloom.functions.columns import evaluate_once
from jobloom.functions.jsonld import JOB_POSTING_FIELDS, job_posting, job_posting_field
from jobloom.functions.keys import posting_key
from jobloom.functions.pages import detail_elements, readable_text, use_small_batches
from jobloom.functions.salary import parse_exact_pay, parse_salary
from jobloom.functions.text import blank_to_null, empty_to_null
from jobloom.operators.keyed import last_per_key, lookup_join
from jobloom.operators.records import flatten_salary
from jobloom.schemas import CAPTURE_ORDER
from jobloom.sources.tables import read_table

# Maps each output column to its label in a page's criteria list.
CRITERIA_LABELS = {
    "seniority_level": "Seniority level",
    "employment_type": "Employment type",
    "job_function": "Job function",
    "industries": "Industries",
}

# Maps each derived field to its source page element. Other fields are an element's text.
_FIELD_TO_ELEMENT = dict.fromkeys(
    ["items", *CRITERIA_LABELS], "criteria"
) | dict.fromkeys(["has_job_posting", *JOB_POSTING_FIELDS], "json_scripts")


def parse_details(detail_pages: DataFrame, *fields: str) -> DataFrame:
    """Replace each page's `html` with `fields`, parsing only the elements they require.

    Supported fields are `description`, `description_markup`, `salary_text` and `pay_text`; `items`
    and those in `CRITERIA_LABELS`; `has_job_posting` and those in `JOB_POSTING_FIELDS`.
    """
    use_small_batches(detail_pages.sparkSession)
    other_cols = [name for name in detail_pages.columns if name != "html"]
    elements = sorted({_FIELD_TO_ELEMENT.get(name, name) for name in fields})
    page = evaluate_once(detail_elements("html", elements)).alias("page")
    parsed = detail_pages.select(*other_cols, page).select(*other_cols, "page.*")
    if "json_scripts" in elements:
        parsed = parsed.withColumn(
            "job_posting", evaluate_once(job_posting("json_scripts"))
        )
    return parsed.select(
        *other_cols, *(_field_column(name).alias(name) for name in fields)
    )


def filter_successful_captures(pages: DataFrame) -> DataFrame:
    """Return the captures with non-null `html`."""
    return pages.filter(col("html").isNotNull())


def get_latest_details(detail_pages: DataFrame, *fields: str) -> DataFrame:
    """Return `fields` from the latest successful capture of each `job_url`."""
    parsed = parse_details(filter_successful_captures(detail_pages), *fields)
    return last_per_key(parsed, ["job_url"], CAPTURE_ORDER).drop(*CAPTURE_ORDER)


def get_latest_details_per_posting(detail_pages: DataFrame, *fields: str) -> DataFrame:
    """Like `get_latest_details`, but deduplicate postings fetched under multiple URLs."""
    latest = get_latest_details(
        detail_pages.withColumn("job_url", posting_key()), *fields
    )
    return latest.withColumnRenamed("job_url", "posting_key")


def parse_offers(detail_pages: DataFrame) -> DataFrame:
    """Parse each capture into a `failed` flag, a `page_description` and a `page_salary`."""
    pages = detail_pages.withColumn("failed", col("html").isNull())
    return parse_details(pages, "description", "salary_text").select(
        *CAPTURE_ORDER,
        "failed",
        "job_url",
        empty_to_null("description").alias("page_description"),
        parse_salary("salary_text").alias("page_salary"),
    )


def get_latest_offers(offers: DataFrame) -> DataFrame:
    """Return the latest successful capture's values per `job_url` from `parse_offers` output."""
    latest = last_per_key(
        offers.filter(~col("failed")).drop("failed"), ["job_url"], CAPTURE_ORDER
    )
    return latest.drop(*CAPTURE_ORDER)


def extract_enrichments(detail_pages: DataFrame) -> DataFrame:
    """Extract the latest `page_description` and `page_salary` for each `job_url`."""
    return get_latest_offers(parse_offers(filter_successful_captures(detail_pages)))


def enrich_records(
    records: DataFrame, enrichments: DataFrame, unique_urls: bool = False
) -> DataFrame:
    """Override record values with non-null ones from `extract_enrichments`, keeping all records.

    With `unique_urls` there is no key skew, so a plain join reuses the partitioning of
    `enrichments` and avoids shuffling them again. Null URLs do not match in that mode.
    """
    enriched_cols = {
        name: coalesce(f"page_{name}", name) for name in ("description", "salary")
    }
    if unique_urls:
        joined = records.join(enrichments, "job_url", "left")
    else:
        joined = lookup_join(records, enrichments, ["job_url"])
    return joined.withColumns(enriched_cols).select(*records.columns)


def extract_readable_descriptions(detail_pages: DataFrame) -> DataFrame:
    """Extract each URL's description with its layout preserved, preferring the JSON-LD version."""
    pages = get_latest_details(
        detail_pages, "escaped_description", "description_markup"
    )
    escaped = blank_to_null("escaped_description")
    markup = coalesce(escaped, "description_markup")
    return pages.filter(markup.isNotNull()).select(
        "job_url",
        when(escaped.isNotNull(), "jsonld").otherwise("element").alias("source"),
        readable_text(markup, escaped.isNotNull()).alias("readable_text"),
    )


def detail_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each URL's description and salary estimate, or nulls if all its fetches failed."""
    pages = read_table(spark, tables_dir, "detail_pages")
    pages = pages.withColumn("succeeded", col("html").isNotNull())
    parsed = parse_details(pages, "description", "salary_text")
    latest = last_per_key(parsed, ["job_url"], ["succeeded", *CAPTURE_ORDER]).select(
        "job_url",
        when(col("succeeded"), col("capture_id")).alias("capture_id"),
        "description",
        "salary_text",
        parse_salary("salary_text").alias("salary"),
    )
    return flatten_salary(latest)


def jsonld_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the JSON-LD JobPosting block into typed columns for each URL that has one."""
    fields = [name for name in JOB_POSTING_FIELDS if name != "escaped_description"]
    pages = read_table(spark, tables_dir, "detail_pages")
    latest = get_latest_details(pages, "has_job_posting", *fields).filter(
        "has_job_posting"
    )
    return latest.drop("has_job_posting").withColumnRenamed(
        "employment_code", "employment_type"
    )


def compensation_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the employer's exact pay, per period and annualized, for each URL that states it."""
    latest = get_latest_details(
        read_table(spark, tables_dir, "detail_pages"), "pay_text"
    )
    with_pay = latest.filter(col("pay_text").isNotNull())
    parsed = with_pay.withColumn("pay", parse_exact_pay("pay_text"))
    return parsed.select("job_url", "pay_text", "pay.*")


def criteria_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seniority, employment type, job function and industries of every fetched URL."""
    return get_latest_details(
        read_table(spark, tables_dir, "detail_pages"), "items", *CRITERIA_LABELS
    )


def description_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each fetched description as readable text with paragraphs and bullets."""
    return extract_readable_descriptions(read_table(spark, tables_dir, "detail_pages"))


def _field_column(name: str) -> Column:
    if name in JOB_POSTING_FIELDS:
        return job_posting_field("job_posting", name)
    if name in CRITERIA_LABELS:
        label = CRITERIA_LABELS[name].lower()
        items = F.filter(
            "criteria", lambda c: (lower(c.label) == label) & c.value.isNotNull()
        )
        return get(items, 0)["value"]
    if name == "has_job_posting":
        return col("job_posting").isNotNull()
    return array_size("criteria") if name == "items" else col(name)
