"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from jobloom.analytics import estimates
from tests.support.brute_force import flatten_posting, valid_records
from tests.support.plain import blank_to_none, posting_key, word_key
from tests.support.tables import assert_rows


def test_distinct_counts(spark, tables):
    groups = defaultdict(list)
    for _, record in valid_records(tables):
        if None not in (record.country, record.category, record.job_url):
            for key in (
                (record.country, record.category),
                (record.country, None),
                (None, None),
            ):
                groups[key].append(record)
    rows = estimates.approx_distinct_postings(spark, tables.path).collect()
    assert Counter(row[:2] for row in rows) == Counter(list(groups))
    for row in rows:
        records = groups[row[:2]]
        posting_count = len({posting_key(record.job_url) for record in records})
        company_count = len(
            {blank_to_none(record.company_name) for record in records} - {None}
        )
        assert row.records == len(records)
        assert abs(row.approx_postings - posting_count) <= max(2, 0.05 * posting_count)
        assert abs(row.approx_companies - company_count) <= max(2, 0.05 * company_count)


def test_pay_quantiles(spark, tables):
    groups = defaultdict(list)
    for posting in tables["job_postings"]:
        low, high, currency = flatten_posting(posting)[6:9]
        if None not in (low, high, currency, posting.country, posting.keyword):
            for keyword in (posting.keyword, None):
                groups[posting.country, currency, keyword].append((low + high) / 2)
    rows = estimates.approx_pay_quantiles(spark, tables.path).collect()
    assert Counter(row[:3] for row in rows) == Counter(list(groups))
    for row in rows:
        values = sorted(groups[row[:3]])
        assert row.postings == len(values) and row.p10 <= row.p50 <= row.p90
        for q, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tol = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= q * len(values) <= max_rank + tol
            )


def test_frequent_titles(spark, tables):
    counts = Counter(
        filter(None, (word_key(r.job_title) for _, r in valid_records(tables)))
    )
    expected = [
        (key, n, counts.total())
        for key, n in counts.items()
        if 1000 * n >= counts.total()
    ]
    assert_rows(estimates.approx_frequent_titles(spark, tables.path), expected)
