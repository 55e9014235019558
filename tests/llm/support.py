"""Helpers for building small test corpora. All of their text is synthetic."""

import os
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobloom.sql import equivalent_sql
from tests.support.tables import assert_rows, require_data_folder

_TEXT, _LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": dict(
        doc_id=_LONG, text=_TEXT, source=_TEXT, lang=_TEXT, n_chars=_LONG
    ),
    "pages": dict(page_id=_LONG, url=_TEXT, html=_TEXT),
    "labels": dict(doc_id=_LONG, quality=pa.int32(), toxic=pa.int32()),
    "benchmark": dict(item_id=_LONG, text=_TEXT),
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key row data size score predicted held_out fingerprint component component_id tokens seed "
    "hits item shard slice order offset target taken weight kept spans n_words host path rule "
    "verdict bigrams matches start ids part packed repeat_no _key alignment groups term documents "
    "counts value rank decoded number n_best"
).split()

_SYLLABLES = "an er ul mo ti sa ve ko rü lé ni da".split()

# Tokenizer edge cases: whitespace variants, contractions, non-Latin scripts and special tokens.
_FRAGMENTS = [
    *" \t\n\r\v\x00\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\ufeff'▁é中😀²",
    *"'s 'll 'LL the international aaaaaaaaaaa 2025 ... <s> <0x41> <|endoftext|> привет".split(),
    *(" " * count for count in (1, 1, 1, 2, 19)),
]
_ANY_TEXT = st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=3)
EDGE_CASE_TEXTS = st.lists(st.sampled_from(_FRAGMENTS) | _ANY_TEXT, max_size=20).map(
    "".join
)


def require_tokenizer(name):
    """Return the path of a file in TOKENIZER_DIR, or skip the test if that variable is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def arrow_table(name, rows):
    """Build an Arrow table from tuples in schema order. Missing trailing values become null."""
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_dataframe(spark, rows, name="documents"):
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_cols = {column: lit("extra") for column in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(arrow_table(name, rows))
        .repartition(3)
        .withColumns(extra_cols)
    )


def write_tables(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def load_dataset_rows(name="documents", size="sf0.01"):
    table = pq.read_table(
        f"{require_data_folder(size)}/{name}.parquet", columns=list(SCHEMAS[name])
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_matches_sql(spark, query, name, folder):
    connection = duckdb.connect()
    connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
    result = query(spark, folder)
    expected = connection.execute(equivalent_sql(query))
    assert result.columns == [column[0] for column in expected.description]
    assert_rows(result, expected.fetchall())


def prose(seed, length):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(length)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents():
    """Return documents covering nulls in every column, empty/long texts and duplicate rows/ids."""
    duplicate_row = (7, prose("twice", 120), "b")
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\v\f", "a"),
        (None, prose("no id", 90), "a"),
        (None, None, None),
        (4, "ÄÖ one\N{NO-BREAK SPACE}word \0 \x1c 😀 İ", "ü"),
        (5, prose("long", 60_000), "b"),
        (6, prose("first six", 40), "a"),
        (6, prose("second six", 40), "a"),
        duplicate_row,
        duplicate_row,
        (-(2**63), "Least", None),
        (2**63 - 1, "Greatest id", "c"),
    ]
