"""Quality filters based on repetition within a document.

Rolling hashes of word n-grams are extended one word at a time, vectorized over a batch of texts.
An n-gram can only repeat if its prefix does, so only the shortest length needs a full sort. No
shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobloom.llm.arrays import (
    Batches,
    is_in_duplicate_group,
    merge_spans,
    concat_ranges,
    splitmix64,
    split_batches,
    split_words,
    is_group_start,
    factorize,
)
from jobloom.llm.corpus import id_column, text_column

SYMBOLS = "[#*$%&|<>]"

# Maximum percentage of a text's characters in duplicate word n-grams, by n (Rae et al., 2021).
NGRAM_LIMITS = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}

_BATCH_BYTES = 512 * 1024
_HASH_BASE = 0x9E3779B97F4A7C15
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Base thresholds for length and repeated words, and percent limits on duplicate characters."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    line_limit: float = 20
    ngram_limits: dict[int, float] = field(default_factory=lambda: dict(NGRAM_LIMITS))


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Compute repetition metrics and a `kept` flag for each row of (`doc_id`, `text`).

    `n_repeat_words` counts the words in all windows that occur at least twice. `dup_line_chars` and
    `dup_Ngram_chars` count the word characters in duplicate lines and n-grams, excluding the first
    occurrence. `base_failed` is true if a text has too few words or too many repeated words. Other
    texts are kept if those character counts, as percentages of `word_chars`, are within the limits.

    Null or empty text scores zero on every metric and fails. Texts are never truncated. Null ids
    and duplicate rows pass through, and other columns are ignored. Limits are inclusive. Empty
    input gives an empty result.
    """
    rules = rules or RepetitionRules()
    limits = {
        f"dup_{n}gram_chars": limit for n, limit in sorted(rules.ngram_limits.items())
    }
    metric_cols = [*_COUNT_COLUMNS, *limits]

    def compute_metrics(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            counts = _compute_repetition_counts(batch["text"], rules)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **{name: counts[name] for name in metric_cols},
                }
            )

    schema = ", ".join(f"{name} long" for name in ["doc_id", *metric_cols])
    metrics = docs.select(id_column(), text_column()).mapInArrow(
        compute_metrics, schema
    )
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    within_limits = [
        100 * col(name) <= limit * col("word_chars")
        for name, limit in {**limits, "dup_line_chars": rules.line_limit}.items()
    ]
    passes_rules = reduce(
        lambda acc, condition: acc & condition, within_limits, ~base_failed
    )
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _compute_repetition_counts(
    texts: pa.Array, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    def sum_by_doc(
        doc_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_idx, weights, len(texts)).astype(np.int64)

    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_to_doc = pc.list_parent_indices(line_lists).to_numpy()
    words, word_to_line = split_words(lines)
    word_to_doc = line_to_doc[word_to_line]
    word_chars = pc.utf8_length(words).to_numpy()

    line_chars = np.bincount(word_to_line, word_chars, len(lines))
    _, dup_lines = _find_duplicate_positions(
        line_to_doc << 32 | factorize(lines), np.flatnonzero(line_chars)
    )
    counts = {
        "n_words": sum_by_doc(word_to_doc),
        "word_chars": sum_by_doc(word_to_doc, word_chars),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS)
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": sum_by_doc(line_to_doc[dup_lines]),
        "dup_line_chars": sum_by_doc(line_to_doc[dup_lines], line_chars[dup_lines]),
    }

    # Salt word hashes with the document index, so windows only match within a single document.
    ngram_hashes = word_hashes = splitmix64(word_to_doc << 32 | factorize(words))
    repeated = np.arange(len(words))
    ngram_sizes = {*rules.ngram_limits, rules.repeat_window}
    for n in range(1, max(ngram_sizes) + 1):
        if n in ngram_sizes:
            repeated, dup_ngrams = _find_duplicate_positions(
                ngram_hashes, repeated[repeated < len(ngram_hashes)]
            )
            covered = _covered_word_positions(dup_ngrams, n)
            counts[f"dup_{n}gram_chars"] = sum_by_doc(
                word_to_doc[covered], word_chars[covered]
            )
        if n == rules.repeat_window:
            counts["n_repeat_words"] = sum_by_doc(
                word_to_doc[_covered_word_positions(repeated, n)]
            )
        ngram_hashes = ngram_hashes[:-1] * _HASH_BASE + word_hashes[n:]
    return counts


def _find_duplicate_positions(
    values: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate values among the ascending `positions`.

    Returns the positions of all occurrences, and the same excluding each value's first occurrence.
    """
    positions = positions[np.argsort(values[positions])]
    repeated = np.sort(
        positions[is_in_duplicate_group(is_group_start(values[positions]))]
    )
    first_occurrences = np.unique(values[repeated], return_index=True)[1]
    return repeated, np.delete(repeated, first_occurrences)


def _covered_word_positions(window_starts: np.ndarray, length: int) -> np.ndarray:
    starts, stops = merge_spans(window_starts, window_starts + length)
    return concat_ranges(starts, stops - starts)
