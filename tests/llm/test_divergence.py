"""Tests for the source divergence audit against exact-integer Python and SQL references."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from jobloom.llm import divergence
from jobloom.llm.divergence import audit_sources, compute_smoothed_rates
from jobloom.llm.queries import source_divergence
from jobloom.llm.stripes import count_stripes
from tests.llm.support import (
    assert_matches_sql,
    make_dataframe,
    make_edge_case_documents,
    prose,
)
from tests.support.plans import settings
from tests.support.tables import assert_rows, require_data_folder


def reference_audit(rows, min_documents=3, top_terms=200):
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, source, lang, *_ in (row + (None,) * 3 for row in rows):
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_rates(lang, counts):
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    rates = {
        group: compute_rates(group[0], counts) for group, counts in term_counts.items()
    }
    for (lang, source), p in rates.items():
        baseline = compute_rates(
            lang,
            sum(
                (counts for group, counts in term_counts.items() if group[0] == lang),
                Counter(),
            ),
        )
        pairs = {
            other_source: sum((p[term] - q[term]) ** 2 // q[term] for term in p)
            for (other_lang, other_source), q in rates.items()
            if other_lang == lang and other_source != source
        }
        overrepresented = (
            term
            for term in p
            if term_counts[lang, source][term] and p[term] > baseline[term]
        )
        terms = {
            term: (p[term] - baseline[term]) ** 2 // baseline[term]
            for term in overrepresented
        }
        for part, scores, limit in (("pair", pairs, None), ("term", terms, top_terms)):
            ranking = sorted(scores, key=lambda item: (-scores[item], item.encode()))
            for rank, item in enumerate(ranking[:limit], 1):
                yield lang, source, part, item, scores[item], rank


@pytest.mark.parametrize("band_sources", [1, 256])
def test_handles_edge_case_documents(spark, band_sources):
    rows = make_edge_case_documents() + [
        (n, "Zoo zoo_ÄÖ 1ä[x`😀 ￮", "z", "de") for n in range(3)
    ]
    rows += [
        (3, "123", "digits", "de"),
        (4, "zoo ZOO zoo", "", "de"),
        (5, "Zoo", None, "de"),
    ]
    rows += [
        (6, "rare words", "a", "few"),
        (7, "only", "b", "few"),
        (8, "a a a", "a", "alone"),
    ]
    result_df = audit_sources(make_dataframe(spark, rows), band_sources=band_sources)
    assert_rows(result_df, list(reference_audit(rows)))


@pytest.mark.parametrize("cells", [40, 1 << 20])
def test_skewed_sources_match_reference_across_spill_and_block_sizes(spark, cells):
    sources = ["hot"] * 4 + list("abcdefgh")
    rows = [(n, prose(n, 30), sources[n % 12], f"l{n % 5 // 4}") for n in range(300)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = audit_sources(
            make_dataframe(spark, rows), 2, 5, spill_cells=cells, block_cells=cells
        )
        assert_rows(result_df, list(reference_audit(rows, 2, 5)))


def test_many_sources_are_compared_in_tiles_of_bounded_size(spark):
    rows = [
        (n, prose(n, 12), "hot" if n % 3 == 0 else f"site{n % 120}") for n in range(360)
    ]
    docs_df = make_dataframe(spark, rows)
    tile_options = {"block_cells": 100, "band_sources": 10}
    assert_rows(
        audit_sources(docs_df, 2, 3, **tile_options), list(reference_audit(rows, 2, 3))
    )

    stripes_df = count_stripes(docs_df, 2)
    group_stats_df = divergence._build_group_stats(docs_df, stripes_df, **tile_options)
    source_counts_df = (
        divergence._assign_groups_to_blocks(group_stats_df)
        .groupBy(*divergence._BLOCK_KEY_COLUMNS)
        .count()
    )
    stripes_by_block = divergence._assign_stripes_to_tiles(
        stripes_df, group_stats_df
    ).groupBy(*divergence._BLOCK_KEY_COLUMNS)
    assert max(row[-1] for row in source_counts_df.collect()) <= 40
    assert (
        max(row[-1] for row in stripes_by_block.agg(F.sum(size("counts"))).collect())
        <= 300
    )


def test_stripes_count_document_and_term_frequencies(spark):
    rows = [
        (1, "b a A", "x", "en"),
        (2, "a", "y", "en"),
        (3, "a", "x", "en"),
        (4, "a", "x", "fr"),
    ]
    stripes = count_stripes(make_dataframe(spark, rows), min_documents=2).collect()
    actual = [(*row[:3], dict(zip(row.sources, row.counts))) for row in stripes]
    assert actual == [("en", "a", 3, {"x": 3, "y": 1})]


def test_smoothed_rates_avoid_integer_overflow():
    counts = [0, 7, 10**13 + 1, 3 * 10**14]
    total = 3 * 10**14 + 11
    assert compute_smoothed_rates(np.array(counts), total).tolist() == [
        1 + 10**9 * (n + 1) // total for n in counts
    ]


def test_handles_empty_input(spark):
    assert audit_sources(make_dataframe(spark, [])).collect() == []


def test_matches_sql_on_sample_dataset(spark):
    assert_matches_sql(spark, source_divergence, "documents", require_data_folder())
