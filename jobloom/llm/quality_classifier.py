"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is built from good text and one from bad. Text is compressed with each in short
chunks, because a long frame soon references its own earlier content rather than the dictionary. The
bytes saved by the good dictionary, per byte of text, are converted to a probability by logistic
(Platt) calibration on labelled rows held out from the dictionaries.

Neither very short nor highly repetitive text benefits from a dictionary, so both show no savings.
To distinguish them, the calibration also uses shortness and compressibility as features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    lit,
    octet_length,
    xxhash64,
)

from jobloom.llm.arrays import Batches
from jobloom.llm.corpus import id_column, text_column
from jobloom.operators.keyed import first_per_key
from jobloom.sources.storage import scratch_table

CHUNK_BYTES = 1024
SNIPPET_BYTES = 128
COMPRESSION_LEVEL = 3

# Sizes of short texts are mostly noise. Adding this to every length smooths them towards a prior.
_PRIOR_BYTES = 100
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries, plus weights for the intercept, savings, shortness and compressed size."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the whole text is good. Null text is scored as empty.

        Empty text has no compression savings, so it gets the base rate learnt for very short texts.
        """
        features = _build_features(self.good, self.bad, text_column(text_col))
        logit = sum(weight * feature for weight, feature in zip(self.weights, features))
        return 1 / (1 + exp(-logit))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    dictionary_bytes: int = 64 * 1024,
) -> CompressionClassifier:
    """Train on the documents whose `doc_id` has a `quality` of 1 (good) or 0 (bad) in `labels`.

    At most `max_examples` labelled documents are sampled by id hash. Half are used to build the
    dictionaries, of up to `dictionary_bytes` each, and the other half to calibrate the score. The
    dictionary type is the same regardless of the number of examples.

    Multiple labels for an id are resolved by majority vote; ties, null labels and null ids are
    dropped. An id with several texts counts once. With no examples, every text scores 0.5.
    """
    with scratch_table(
        docs.sparkSession, _sample_training_examples(docs, labels, max_examples)
    ) as examples:
        # Split by text hash so duplicates can't leak from the dictionaries into calibration.
        is_calibration = xxhash64("text") < 0
        good_dict, bad_dict = (
            _build_dictionary(
                examples.filter(~is_calibration & class_filter), dictionary_bytes
            )
            for class_filter in (col("good"), ~col("good"))
        )
        calibration_df = examples.filter(is_calibration).select(
            "good", *_build_features(good_dict, bad_dict, col("text"))
        )
        matrix = np.array(sorted(calibration_df.collect()), float).reshape(
            -1, len(calibration_df.columns)
        )
    return CompressionClassifier(
        good_dict, bad_dict, _fit_logistic_regression(matrix[:, 1:], matrix[:, 0])
    )


def score_documents(
    docs: DataFrame, model: CompressionClassifier, threshold: float
) -> DataFrame:
    """Return (`doc_id`, `score`, `predicted`) for every row, including duplicates and null ids.

    Scores at or above `threshold` are predicted good. No shuffle is needed, and empty input returns
    an empty result.
    """
    scored = docs.select(id_column(), model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: CompressionClassifier, threshold: float
) -> DataFrame:
    """Return the rows that score at least `threshold`, with all columns unchanged."""
    return docs.filter(model.score() >= threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    quality = col("quality").cast("int")
    votes = (
        labels.filter(quality.isin(0, 1))
        .groupBy(id_column())
        .agg(avg(quality).alias("vote"))
    )
    sampled_labels = (
        votes.filter(col("vote") != 0.5)
        .join(docs.select(id_column()).distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
        .select("doc_id", (col("vote") > 0.5).alias("good"))
    )
    examples = docs.select(id_column(), text_column()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return first_per_key(examples, ["doc_id"], [xxhash64("text")])


def _split_chunks(text: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    return (text[start : start + size] for start in range(0, len(text), size))


def _build_dictionary(examples: DataFrame, max_bytes: int) -> bytes:
    """Build a raw-content dictionary from the examples' distinct snippets, ordered by hash."""

    def split_snippets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            snippets = [
                snippet
                for text in texts
                for snippet in _split_chunks(text, SNIPPET_BYTES)
            ]
            yield pa.record_batch({"snippet": pa.array(snippets, pa.binary())})

    snippets = examples.select(col("text").cast("binary")).mapInArrow(
        split_snippets, "snippet binary"
    )
    sampled = (
        snippets.distinct()
        .orderBy(xxhash64("snippet"))
        .limit(max_bytes // SNIPPET_BYTES)
    )
    return b"".join(row.snippet for row in sampled.collect())


def _build_features(good_dict: bytes, bad_dict: bytes, text: Column) -> list[Column]:
    def compute_compressed_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _build_compressor(good_dict), _build_compressor(bad_dict)
        for texts in batches:
            sizes = [
                [
                    sum(
                        map(len, map(compressor.compress, _split_chunks(value.as_py())))
                    )
                    for compressor in compressors
                ]
                for value in texts
            ]
            yield pa.array(sizes, pa.list_(pa.int64()))

    sizes = arrow_udf(compute_compressed_sizes, "array<long>")(text.cast("binary"))
    good_size, bad_size = sizes[0], sizes[1]
    length = octet_length(text) + float(_PRIOR_BYTES)
    percent_saved = 100 * (bad_size - good_size) / length
    return [lit(1.0), percent_saved, _PRIOR_BYTES / length, 10 * good_size / length]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, **({"dict_data": raw} if dictionary else {})
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit ridge logistic regression by damped Newton steps; stays finite on separable classes."""
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (predicted - labels) + _L2_PENALTY * weights
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
    return tuple(map(float, weights))
