"""Test the memory usage of page parsing. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, lit, rpad

from jobloom.analytics.quality import compute_markup_coverage
from jobloom.functions import pages
from jobloom.operators.details import parse_details
from jobloom.operators.listings import parse_captures, parse_pages
from jobloom.plans.repair import backfill_dataset
from jobloom.sources import parsed_pages
from jobloom.sources.data_folder import DataFolder
from jobloom.streaming.base import read_file_stream
from jobloom.streaming.listings import RecentDedup
from tests.support.samples import record, table

MB = 1 << 20
NUM_PAGES = 60


@pytest.fixture
def session(spark):
    """A session in which no page has been parsed yet."""
    return spark.newSession()


def make_large_pages(session, *columns):
    capture_cols = "id AS capture_id", "timestamp_seconds(id) AS captured_at"
    html = "rpad(string(id), 100000, 'x') AS html"
    return session.range(NUM_PAGES, numPartitions=1).selectExpr(
        *capture_cols, html, *columns
    )


def searches(session):
    return make_large_pages(
        session, "'dev1' AS device_id", "'a|b|c' AS unit_id", "id AS start_index"
    )


def details(session):
    return make_large_pages(session, "string(id) AS job_url")


def with_batch_size_check(captures):
    """Add a pass-through UDF that fails the job if an Arrow batch holds over 3 MB of HTML."""

    @arrow_udf("string")
    def check_batch_size(html: pa.Array) -> pa.Array:
        if html.nbytes > 3 * MB:
            raise ValueError(f"Python was sent {html.nbytes} bytes at once.")
        return html

    return captures.withColumn("html", check_batch_size("html"))


@pytest.fixture
def unread_pages(monkeypatch):
    """Stub ingest file reads with size-checked pages; return the factories not yet consumed."""
    unread = {"search_pages": searches, "detail_pages": details}

    def read_files(spark, tables_dir, name, paths):
        return with_batch_size_check(unread.pop(name)(spark))

    monkeypatch.setattr(parsed_pages, "read_files", read_files)
    return unread


@pytest.mark.parametrize("parse", [parse_pages, parse_details])
def test_parsing_limits_arrow_batch_size(spark, parse):
    @arrow_udf("long")
    def batch_bytes(html: pa.Array) -> pa.Array:
        return pa.repeat(html.nbytes, len(html))

    html = rpad(col("id").cast("string"), 100_000, "x").alias("html")
    captures = spark.newSession().range(200, numPartitions=1).select(html)
    parsed = parse(
        captures.withColumn("bytes", batch_bytes("html")), "salary_text"
    ).collect()
    assert len(parsed) == 200 and max(row.bytes for row in parsed) < 3 * MB


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(pages.BATCH_BYTES_CONFIG_KEY, 32 * MB)
    configured_size = session.conf.get(pages.BATCH_BYTES_CONFIG_KEY)
    parse_pages(session.range(1).select(lit("").alias("html")))
    assert session.conf.get(pages.BATCH_BYTES_CONFIG_KEY) == configured_size


def test_large_batch_is_not_fully_materialized_as_strings(spark):
    texts = [f"{n}€" + "x" * 100_000 for n in range(300)] + [None, "y" * 3 * MB, ""]
    batch = pa.array(texts)
    process_batch = pages._make_batched_udf(lambda page: len(page or ""), "long").func
    assert len(process_batch(batch[:0])) == 0
    tracemalloc.start()
    try:
        lengths = process_batch(batch)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert lengths.to_pylist() == [len(text or "") for text in texts]
    assert peak < 10 * MB


def test_incremental_load_uses_small_batches(session, folder):
    folder.detail_pages.add(details(folder.spark).filter("capture_id < 5"))
    reopened = DataFolder(session, folder.path)
    assert (
        reopened.detail_pages.add(with_batch_size_check(details(session))).captures
        == NUM_PAGES - 5
    )


def test_markup_coverage_uses_small_batches(session):
    report = compute_markup_coverage(with_batch_size_check(details(session))).collect()
    assert [(row.pages, row.present) for row in report] == [(NUM_PAGES, 0)] * 5


def test_salary_parsing_uses_small_batches(session):
    parsed = parse_captures(
        with_batch_size_check(searches(session)), "salary_text"
    ).collect()
    assert [row.cards for row in parsed] == [[]] * NUM_PAGES


def test_stream_parsing_uses_small_batches(session, tmp_path):
    searches(session).write.parquet(f"{tmp_path}/arrivals")
    stream = read_file_stream(session, f"{tmp_path}/arrivals", "search_pages")
    query = RecentDedup(session, f"{tmp_path}/job").start(
        with_batch_size_check(stream), availableNow=True
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == NUM_PAGES


def test_tag_backfill_uses_small_batches(session, tmp_path):
    dataset = DataFolder(session, str(tmp_path)).canonical
    dataset.adopt(table(session, "job_postings", [record("u")]))
    units = session.createDataFrame([("a|b|c", 0)], "unit_id string, job_idx int")
    untagged = backfill_dataset(
        dataset, with_batch_size_check(searches(session)), units
    ).collect()
    assert [(row.job_url, row.candidate_units) for row in untagged] == [("u", 0)]
