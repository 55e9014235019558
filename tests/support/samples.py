"""Builders for small test pages, records and tables. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from html import escape

import pyarrow as pa
import pyarrow.parquet as pq

from jobloom.schemas import RECORD_FIELDS

START = datetime(2025, 5, 1, tzinfo=UTC)
UNIT = "Germany|Tools|Tool Maker"

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_BOOL = pa.bool_()
_TIMESTAMP = pa.timestamp("us", "UTC")
_SALARY = pa.struct({"min_amount": _LONG, "max_amount": _LONG, "currency": _TEXT})
_JOBS = pa.list_(pa.struct({"name": _TEXT, "alternative_names": pa.list_(_TEXT)}))
_SEARCH_COLUMNS = {"device_id": _TEXT, "unit_id": _TEXT}
_PAGE_COLUMNS = {"html": _TEXT, "captured_at": _TIMESTAMP}
_TABLE_COLUMNS = {
    "taxonomy": dict(category_pos=_INT, name=_TEXT, description=_TEXT, jobs=_JOBS),
    "countries": dict(
        country=_TEXT,
        iso_code=_TEXT,
        default_pos=_INT,
        tier=_INT,
        gdp_billions=pa.float64(),
    ),
    "term_lexicon": dict(term=_TEXT, kind=_TEXT),
    "run_requests": dict(
        run_id=_LONG,
        device_no=_INT,
        device_count=_INT,
        countries_spec=_TEXT,
        categories_spec=_TEXT,
        device_id=_TEXT,
        full_countries=_BOOL,
        override_checkpoint=_BOOL,
    ),
    "search_pages": dict(
        capture_id=_LONG, **_SEARCH_COLUMNS, start_index=_LONG, **_PAGE_COLUMNS
    ),
    "detail_pages": dict(capture_id=_LONG, job_url=_TEXT, **_PAGE_COLUMNS),
    "saved_cursors": dict(**_SEARCH_COLUMNS, next_start=_LONG),
    "cursor_events": dict(
        seq=_LONG,
        **_SEARCH_COLUMNS,
        kind=_TEXT,
        next_start=_LONG,
        written_at=_TIMESTAMP,
    ),
    "shard_lines": dict(file_name=_TEXT, line_no=_LONG, line_text=_TEXT),
    "job_postings": {
        name: _SALARY if name == "salary" else _TEXT for name in RECORD_FIELDS
    },
    "title_labels": dict(label_id=_LONG, job_title=_TEXT, rater=_TEXT, is_hype=_BOOL),
}


def arrow_table(name, rows):
    """Build an Arrow table from dicts or tuples in column order. Omitted values are null."""
    columns = _TABLE_COLUMNS[name]
    rows = [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows]
    return pa.Table.from_pylist(rows, pa.schema(columns))


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def write_table(path, name, rows):
    pq.write_table(arrow_table(name, rows), path)


def at(**elapsed):
    return START + timedelta(**elapsed)


def job(name, *aliases):
    return {"name": name, "alternative_names": list(aliases)}


def request(run_id, **flags):
    return {
        "run_id": run_id,
        "full_countries": False,
        "override_checkpoint": False,
    } | flags


def record(url, **fields):
    return dict.fromkeys(RECORD_FIELDS) | {"job_url": url} | fields


def line(url, **fields):
    return json.dumps(record(url, **fields))


def pay(min_amount, max_amount, currency="USD"):
    return {"min_amount": min_amount, "max_amount": max_amount, "currency": currency}


def element(selector, inner_html, **attributes):
    """Render a `tag.class` element, or an empty string if `inner_html` or any attribute is None."""
    if inner_html is None or None in attributes.values():
        return ""
    tag, class_name = selector.split(".")
    attributes_html = "".join(
        f' {name}="{escape(value)}"' for name, value in attributes.items()
    )
    return f'<{tag} class="plain\n {class_name}"{attributes_html}>\n {inner_html}\n</{tag}>'


def card(
    url, title="Tool Maker", company="Firm", location="Town", salary=None, posted=None
):
    return element(
        "div.job-search-card",
        element("a.base-card__full-link", "Open", href=url)
        + element("h3.base-search-card__title", title)
        + element("h4.base-search-card__subtitle", company)
        + f"<div><img alt><!---->{element('span.job-search-card__location', location)}</div>"
        + element("span.job-search-card__salary-info", salary)
        + element("time.job-search-card__listdate", "lately", datetime=posted),
    )


def cards(*urls):
    return "".join(map(card, urls))


def script(body):
    body = body if isinstance(body, str) else json.dumps(body)
    return f'<script type="application/ld+json">{body}</script>'


def make_detail_html(
    description=None, estimate=None, compensation=None, criteria=(), block=None
):
    items = (
        element(
            "li.description__job-criteria-item",
            element("h3.description__job-criteria-subheader", label)
            + element("span.description__job-criteria-text", value),
        )
        for label, value in criteria
    )
    return (
        ("" if block is None else script(block))
        + element("div.compensation__salary", compensation)
        + element("span.job-details-salary-estimate__total-salary", estimate)
        + element("div.show-more-less-html__markup", description)
        + f"<ul>{''.join(items)}</ul>"
    )
