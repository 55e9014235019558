"""Arrow UDFs that cut the raw fields out of search and detail pages.

Spark cannot prune columns inside a UDF, so callers name the fields that they need and only those
are looked for. Everything beyond finding text (salaries, dates, JSON) is left to Spark expressions.
"""

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from jobloom.functions import markup
from jobloom.functions.columns import ColumnOrName
from jobloom.functions.markup import Attribute, Selector

# The text that a Python worker takes at a time. As strings it can need four times as much.
BATCH_BYTES = 2 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Where the job board puts each field on a page of search results.
CARD = Selector("div.job-search-card")
TITLE = Selector("h3.base-search-card__title")
COMPANY = Selector("h4.base-search-card__subtitle")
LOCATION = Selector("span.job-search-card__location")
LINK = Selector("a.base-card__full-link")
CARD_SALARY = Selector("span.job-search-card__salary-info")
LIST_DATE = Selector("time.job-search-card__listdate")

# Where it puts each field on the page of a single posting.
DESCRIPTION = Selector("div.show-more-less-html__markup")
ESTIMATE = Selector("span.job-details-salary-estimate__total-salary")
COMPENSATION = Selector("div.compensation__salary")
CRITERION = Selector("li.description__job-criteria-item")
CRITERION_LABEL = Selector("h3.description__job-criteria-subheader")
CRITERION_VALUE = Selector("span.description__job-criteria-text")

_HREF_ATTRIBUTE = Attribute("href")
_DATETIME_ATTRIBUTE = Attribute("datetime")

_CARD_READERS = {
    "job_title": TITLE.text,
    "company_name": COMPANY.text,
    "location": LOCATION.text,
    "job_url": lambda card: _HREF_ATTRIBUTE.of(LINK.first(card)),
    "salary_text": CARD_SALARY.text,
    "posted_date": lambda card: _DATETIME_ATTRIBUTE.of(LIST_DATE.first(card)),
}
CARD_FIELDS = tuple(_CARD_READERS)

# The quickest way to tell that a required field is absent, for when its value isn't wanted.
_REQUIRED_FIELD_CHECKS = {
    "job_title": TITLE.first,
    "company_name": COMPANY.first,
    "location": LOCATION.first,
    "job_url": _CARD_READERS["job_url"],
}
REQUIRED_CARD_FIELDS = tuple(_REQUIRED_FIELD_CHECKS)


class _CriteriaParser(dict):
    """The label and value in a criterion's markup. The same few recur on nearly every page."""

    def __missing__(self, item: str) -> tuple:
        found = CRITERION_LABEL.text(item), CRITERION_VALUE.text(item)
        if len(self) < 5000 and len(item) < 1000:
            self[item] = found
        return found

    def on_page(self, page: str) -> list[tuple]:
        return [self[item] for item in CRITERION.contents(page)]


_DETAIL_READERS = {
    "description": DESCRIPTION.text,
    "description_markup": lambda page: next(DESCRIPTION.contents(page), None),
    "salary_text": ESTIMATE.text,
    "pay_text": COMPENSATION.text,
    "criteria": _CriteriaParser().on_page,
}
_DETAIL_TYPES = {
    "criteria": "array<struct<label: string, value: string>>",
    "json_scripts": "array<string>",
}


def use_small_batches(spark: SparkSession) -> None:
    """Have Spark send Python `BATCH_BYTES` at a time, unless the session has a limit of its own.

    The setting stays, because Spark only reads it when the caller runs the query.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def search_cards(html: ColumnOrName, fields: Sequence[str] = CARD_FIELDS) -> Column:
    """A page's job cards in document order, as an array of structs with `fields` and `valid`.

    An absent field is null and an empty one the empty string. A card is valid if none of its
    required fields is absent. A null page has no cards.
    """
    readers = _REQUIRED_FIELD_CHECKS | {name: _CARD_READERS[name] for name in fields}

    def read_card(card: str) -> tuple:
        found = {name: read(card) for name, read in readers.items()}
        valid = None not in map(found.get, REQUIRED_CARD_FIELDS)
        return (*map(found.get, fields), valid)

    def read_cards(page: str | None) -> list[tuple]:
        return [
            read_card(card)
            for card in CARD.contents(markup.mask_non_markup(page or ""))
        ]

    members = ", ".join([*(f"{name}: string" for name in fields), "valid: boolean"])
    return _make_batched_udf(read_cards, f"array<struct<{members}>>")(html)


def detail_elements(html: ColumnOrName, elements: Sequence[str]) -> Column:
    """A struct with the named parts of a detail page; null for a null page.

    The parts are `description`, `description_markup`, `salary_text` (the board's estimate),
    `pay_text` (the employer's figure), `criteria` and `json_scripts`.
    """
    readers = {
        name: _DETAIL_READERS[name] for name in elements if name != "json_scripts"
    }

    def read_elements(page: str | None) -> dict | None:
        if page is None:
            return None
        shown = markup.mask_non_markup(page) if readers else ""
        found = {name: read(shown) for name, read in readers.items()}
        if "json_scripts" in elements:
            scripts = markup.extract_scripts(page, "application/ld+json")
            found["json_scripts"] = list(map(_without_repeated_keys, scripts))
        return found

    members = ", ".join(
        f"{name}: {_DETAIL_TYPES.get(name, 'string')}" for name in elements
    )
    return _make_batched_udf(read_elements, f"struct<{members}>")(html)


def readable_text(description: ColumnOrName, escaped: ColumnOrName) -> Column:
    """Description markup as text with paragraphs and bullets. Escaped markup is decoded first."""

    def make_readable(text: str | None, is_escaped: bool) -> str | None:
        return None if text is None else markup.readable(text, is_escaped)

    return _make_batched_udf(make_readable, "string")(description, escaped)


def _without_repeated_keys(script: str) -> str:
    """JSON lets a key repeat and the last value count, but by default Spark's parser does not."""
    repeats = []

    def members(pairs: list[tuple]) -> dict:
        unique = dict(pairs)
        repeats.append(len(unique) < len(pairs))
        return unique

    try:
        value = json.loads(script, object_pairs_hook=members, parse_float=str.encode)
        return _as_json(value) if any(repeats) else script
    except (ValueError, RecursionError):
        return script


def _as_json(value: object) -> str:
    """Like `json.dumps`, but fractions come as bytes and keep their exact spelling."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(k)}:{_as_json(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return value.decode() if isinstance(value, bytes) else json.dumps(value)


def _make_batched_udf(read: Callable, returns: str) -> Callable[..., Column]:
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def read_slice(columns: Sequence[pa.Array]) -> pa.Array:
        # Retries and polls capture the same page many times over; a slice reads each only once.
        return pa.array(
            list(map(cache(read), *map(_python_values, columns))), arrow_type
        )

    def read_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(read_slice, _split_batch(columns))))

    read_batch.__name__ = read.__name__
    return arrow_udf(read_batch, spark_type)


def _split_batch(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    """A batch in order, in pieces of at most `BATCH_BYTES`. A longer page is a piece of its own."""
    half = len(columns[0]) // 2
    if half and sum(column.nbytes for column in columns) > BATCH_BYTES:
        yield from _split_batch([column[:half] for column in columns])
        yield from _split_batch([column[half:] for column in columns])
    else:
        yield columns


def _python_values(column: pa.Array) -> list:
    try:
        return column.to_pylist()
    except UnicodeDecodeError:
        # A page was cut off in the middle of a character.
        pages = column.cast(pa.large_binary()).to_pylist()
        return [
            None if page is None else page.decode(errors="replace") for page in pages
        ]


# The two modules travel inside the UDFs, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
