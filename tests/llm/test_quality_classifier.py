"""Tests for the compression-based quality classifier, using held-out rows and synthetic spam."""

import zlib

import numpy as np
import pytest
import zstandard

from jobloom.llm.quality_classifier import (
    fit_classifier,
    filter_by_quality,
    score_documents,
)
from jobloom.llm.queries import train_quality_model, quality_scores
from tests.llm.plain_mixing import spark_hash
from tests.llm.support import (
    make_dataframe,
    load_dataset_rows,
    make_edge_case_documents,
    prose,
    write_tables,
)
from tests.support.tables import assert_rows, require_data_folder


def spam(seed, length):
    return " ".join(f"{word.upper()}!!!" for word in prose(seed, length).split())


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


LABELLED_DOCS = [(n, (spam, prose)[n % 2](n, 200)) for n in range(100, 220)]
LABELS = [(n, n % 2) for n, _ in LABELLED_DOCS]


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    labels = {
        doc_id: quality for doc_id, quality, _ in load_dataset_rows("labels", "sf0.1")
    }
    rows = quality_scores(spark, require_data_folder("sf0.1")).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    y_true, y_pred, y_score = np.array(
        [(labels[r.doc_id], r.predicted, r.score) for r in held_out_rows]
    ).T
    assert y_pred[y_true == 1].mean() > 0.98 and y_pred[y_true == 0].mean() < 0.1
    assert np.mean((y_score - y_true) ** 2) < 0.02


@pytest.mark.parametrize("dictionary_bytes", [2048, 1 << 20])
def test_dictionaries_calibration_and_scores_match_reference(spark, dictionary_bytes):
    docs_df = make_dataframe(spark, LABELLED_DOCS + make_edge_case_documents())
    model = fit_classifier(
        docs_df,
        make_dataframe(spark, LABELS, "labels"),
        dictionary_bytes=dictionary_bytes,
    )

    def split_into_chunks(text, size):
        data = (text or "").encode()
        return [data[offset : offset + size] for offset in range(0, len(data), size)]

    def build_dictionary(label):
        texts = [
            text
            for n, text in LABELLED_DOCS
            if n % 2 == label and spark_hash(text) >= 0
        ]
        snippets = sorted(
            {chunk for text in texts for chunk in split_into_chunks(text, 128)},
            key=spark_hash,
        )
        return b"".join(snippets[: dictionary_bytes // 128])

    assert (model.good, model.bad) == (build_dictionary(1), build_dictionary(0))
    dictionaries = map(zstandard.ZstdCompressionDict, (model.good, model.bad))
    compressors = [
        zstandard.ZstdCompressor(3, dictionary).compress for dictionary in dictionaries
    ]

    def extract_features(text):
        good_size, bad_size = (
            sum(len(compress(chunk)) for chunk in split_into_chunks(text, 1024))
            for compress in compressors
        )
        length = len((text or "").encode()) + 100
        return (
            np.array([length, 100 * (bad_size - good_size), 100, 10 * good_size])
            / length
        )

    def score_text(text):
        return float(1 / (1 + np.exp(-extract_features(text) @ model.weights)))

    calibration_set = [
        (n % 2, text) for n, text in LABELLED_DOCS if spark_hash(text) < 0
    ]
    gradient = sum(
        (score_text(text) - label) * extract_features(text)
        for label, text in calibration_set
    )
    assert gradient + 0.1 * np.array(model.weights) == pytest.approx(
        np.zeros(4), abs=1e-6
    )
    expected = [
        (doc_id, score_text(text))
        for doc_id, text, *_ in LABELLED_DOCS + make_edge_case_documents()
    ]
    scored_df = score_documents(docs_df, model, 0.3).drop("predicted")
    assert_rows(scored_df.orderBy("score"), sorted(expected, key=lambda row: row[1]))


def test_held_out_labels_do_not_affect_training(spark, tmp_path):
    docs_df = make_dataframe(spark, LABELLED_DOCS)
    flipped_labels = [
        (n, 1 - label if is_held_out(n) else label) for n, label in LABELS
    ]
    baseline_model = train_quality_model(docs_df, write_tables(tmp_path, labels=LABELS))
    assert (
        train_quality_model(
            docs_df.repartition(5), write_tables(tmp_path, labels=flipped_labels)
        )
        == baseline_model
    )


def test_handles_edge_case_documents_and_labels(spark):
    trailing_spam_doc = (300, f"{prose(0, 300)} {spam(0, 9000)}")
    docs_df = make_dataframe(
        spark, [*LABELLED_DOCS, *make_edge_case_documents(), trailing_spam_doc]
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (6, 1),
        (7, 1),
        (7, 1),
        (5, 0),
        (5, 1),
        (999, 0),
    ]
    model = fit_classifier(
        docs_df, make_dataframe(spark, LABELS + edge_case_labels, "labels")
    )
    rows = score_documents(docs_df, model, 0.3).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert scores[1] == scores[2] and scores[300] < 0.1 and scores[5] > 0.9

    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in rows
    )


def test_handles_empty_inputs_and_single_class_labels(spark):
    docs_df = make_dataframe(spark, LABELLED_DOCS)
    empty_df = make_dataframe(spark, [])
    untrained_model = fit_classifier(empty_df, make_dataframe(spark, [], "labels"))
    assert {
        row.score for row in score_documents(docs_df, untrained_model, 0.3).collect()
    } == {0.5}
    assert score_documents(empty_df, untrained_model, 0.3).collect() == []
    positive_only_model = fit_classifier(
        docs_df, make_dataframe(spark, LABELS[1::2], "labels")
    )
    assert (
        filter_by_quality(
            docs_df.filter("doc_id % 2 = 1"), positive_only_model, 0.3
        ).count()
        == 60
    )
