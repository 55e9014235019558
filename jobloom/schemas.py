"""Explicit schema definitions. The library never infers a schema from data."""

SALARY_STRUCT = "struct<min_amount: bigint, max_amount: bigint, currency: string>"
SALARY_FIELDS = ("min_amount", "max_amount", "currency")

# The ten fields of a job record, in the column order used by every file.
RECORD_FIELDS = (
    "country",
    "category",
    "keyword",
    "job_title",
    "company_name",
    "location",
    "salary",
    "job_url",
    "posted_date",
    "description",
)
RECORD_SCHEMA = ", ".join(
    f"{name} {SALARY_STRUCT if name == 'salary' else 'string'}"
    for name in RECORD_FIELDS
)
RECORD_STRUCT = f"struct<{RECORD_SCHEMA}>"

# Columns that identify the search a record came from.
TAG_COLUMNS = ("country", "category", "keyword")

# Grouping keys for most market reports.
MARKET_KEYS = ("country", "category")

# Identifies one search on one device. Cursors and repeat detection are tracked per search.
SEARCH_KEYS = ("device_id", "unit_id")

# Identifies a posting within one search on one device.
LISTING_KEYS = (*SEARCH_KEYS, "job_url")

# Capture IDs are assigned on arrival, so they are only a tiebreaker for equal timestamps.
CAPTURE_ORDER = ("captured_at", "capture_id")

TAXONOMY_JOBS_TYPE = "array<struct<name: string, alternative_names: array<string>>>"

TABLE_SCHEMAS = {
    "taxonomy": f"category_pos int, name string, description string, jobs {TAXONOMY_JOBS_TYPE}",
    "countries": "country string, iso_code string, default_pos int, tier int, gdp_billions double",
    "term_lexicon": "term string, kind string",
    "run_requests": (
        "run_id bigint, device_no int, device_count int, countries_spec string, "
        "categories_spec string, device_id string, full_countries boolean, "
        "override_checkpoint boolean"
    ),
    "search_pages": (
        "capture_id bigint, device_id string, unit_id string, start_index bigint, html string, "
        "captured_at timestamp"
    ),
    "detail_pages": "capture_id bigint, job_url string, html string, captured_at timestamp",
    "saved_cursors": "device_id string, unit_id string, next_start bigint",
    "cursor_events": (
        "seq bigint, device_id string, unit_id string, kind string, next_start bigint, "
        "written_at timestamp"
    ),
    "shard_lines": "file_name string, line_no bigint, line_text string",
    "job_postings": RECORD_SCHEMA,
    "title_labels": "label_id bigint, job_title string, rater string, is_hype boolean",
}

# A state row holds a cursor or a reset. A change row upserts it, or deletes it if `deleted` is true.
CURSOR_STATE_SCHEMA = f"{TABLE_SCHEMAS['saved_cursors']}, last_seq bigint"
CURSOR_CHANGES_SCHEMA = f"{CURSOR_STATE_SCHEMA}, deleted boolean"
