"""Tests for repeated-span removal and suffix sorting against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobloom.llm.difference_cover import DIFFERENCE_COVERS, SuffixSorter
from jobloom.llm.queries import repeated_spans
from jobloom.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import (
    make_dataframe,
    load_dataset_rows,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import assert_rows, require_data_folder


def reference_span_removal(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    window_hashes = [
        [hash(t[pos : pos + length]) for pos in range(len(t) - length + 1)]
        for _, t in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, text), doc_hashes in zip(texts, window_hashes):
        removal_mask = bytearray(len(text))
        for pos, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, length, **options):
    result = remove_repeated_spans(
        make_dataframe(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert Counter(map(repr, actual)) == Counter(
        map(repr, reference_span_removal(rows, length))
    )


def test_difference_covers_generate_every_residue():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("depth", [1, 6, 7, 20, 64, 127, 400])
def test_buckets_form_the_suffix_array(depth):
    rng = random.Random(depth)
    text = bytearray(bytes(rng.choices(b"\0a\xff ", k=70)) * 30 + bytes(500))
    for pos in rng.sample(range(len(text)), 6):
        text[pos] = 1
    text, starts = bytes(text), np.arange(len(text) - depth + 1)
    buckets = list(SuffixSorter(depth, bucket_size=200).sorted_buckets(text, starts))
    suffixes, differs_from_previous = map(np.concatenate, zip(*buckets))
    windows = [text[pos : pos + depth] for pos in suffixes]
    assert (
        len(buckets) > 2
        and sorted(suffixes) == starts.tolist()
        and windows == sorted(windows)
    )
    assert differs_from_previous.tolist() == [
        a != b for a, b in zip([None, *windows], windows)
    ]


def test_matches_reference_on_sample_dataset(spark):
    rows = load_dataset_rows(size="sf0.001")
    repeat_flags = (bool(spans) for _, _, spans, _ in reference_span_removal(rows, 250))
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            has_repeats,
        )
        for (doc_id, size, spans, retained_bytes), has_repeats in zip(
            reference_span_removal(rows, 400), repeat_flags
        )
    ]
    assert_rows(repeated_spans(spark, require_data_folder("sf0.001")), expected)


def test_handles_edge_case_documents_and_repeats_at_length_threshold(spark):
    passage = "".join(random.Random(8).choices("abcdefgh", k=1200))
    rows = [
        *make_edge_case_documents(),
        (20, f"é{passage[:399]}1"),
        (21, f"©{passage[:399]}2"),
        (22, f"3{passage[400:799]}3"),
        (23, f"4{passage[400:799]}4"),
        (24, passage[800:1000]),
        (25, passage[1000:]),
        (26, passage[800:]),
        (27, "x" * 400),
        (28, "y" * 401),
        (29, "<" + "abc" * 9000 + ">"),
        (30, prose("long", 60_000)[7000:9000]),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [3, 48])
def test_splitting_skewed_anchors_does_not_change_result(spark, length):
    quote = prose("quote", 25)
    rows = [
        (n, f"{prose(n, 6)} {quote[: 30 + n]} {prose(-n, 6)}") for n in range(1, 150)
    ]
    rows += [(200, "ab" * 300), *[(201, prose("copy", 30))] * 20]
    assert_matches_brute_force(spark, rows, length, anchor_bytes=300)


@pytest.mark.parametrize("anchor_bytes", [500, 1 << 20])
def test_flags_repeats_below_removal_threshold(spark, anchor_bytes):
    passage = prose("passage", 60)[:300]
    duplicate_text = prose("copied", 200)
    rows = [(n, f"{prose(n, 30)} {passage} {prose(-n, 30)}") for n in (1, 2)]
    rows += [
        (3, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text[500:790]),
        (6, duplicate_text[:150]),
        (7, prose(7, 99)),
    ]
    result = remove_repeated_spans(
        make_dataframe(spark, rows), 400, 250, anchor_bytes
    ).collect()
    assert {row.doc_id for row in result if row.spans} == {3, 4}
    assert {row.doc_id for row in result if row.has_repeats} == {1, 2, 3, 4, 5}


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_dataframe(spark, []), 400, 250).collect() == []
