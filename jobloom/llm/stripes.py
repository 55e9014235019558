"""Count terms with the *stripes* pattern: one row per (language, term) with its per-source counts.

Each task pre-aggregates whole documents into a hash table of stripes and spills it to the shuffle
when it is full. A term is therefore shuffled once per spill, regardless of its document frequency
or the size of its sources. The partial aggregates are sorted by key and merged in a streaming pass.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobloom.llm.arrays import Batches, split_batches, split_words, is_group_start
from jobloom.llm.corpus import text_column
from jobloom.llm.ragged import ragged_bytes_to_arrow, arrow_to_ragged_bytes

STRIPE_SCHEMA = "lang string, term string, documents long, sources array<string>, counts array<long>"

# Terms consist of lowercased ASCII letters and any non-ASCII characters.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b > 0x7F or chr(b).isalpha() else ord(" ") for b in range(256)).lower(),
    np.uint8,
)
_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_ROWS = 50_000


def count_stripes(
    docs: DataFrame, min_documents: int = 1, spill_threshold: int = 1 << 20
) -> DataFrame:
    """Return `STRIPE_SCHEMA` rows for terms in at least `min_documents` rows of their language.

    Stripes are sparse: each lists only the sources that contain its term. A task buffers about
    `spill_threshold` per-source counts at a time; this setting does not affect the result.
    """

    def pre_aggregate(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            buffer.append(_Stripes.of_documents(batch))
            if sum(len(part.counts) for part in buffer) > spill_threshold:
                buffer = [_Stripes.merged(buffer)]
                if 4 * len(buffer[0].counts) > 3 * spill_threshold:
                    yield from _split_batches(buffer.pop().to_rows())
        if buffer:
            yield from _split_batches(_Stripes.merged(buffer).to_rows())

    def merge_sorted(batches: Batches) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = _Stripes.merged(
                list(map(_Stripes.of_rows, [*pending, batch]))
            ).to_rows()
            # Carry over the last row, since its key may continue in the next batch.
            pending = [rows[len(rows) - 1 :]]
            yield _filter_frequent_terms(rows[: len(rows) - 1], min_documents)
        yield from (_filter_frequent_terms(rows, min_documents) for rows in pending)

    texts = docs.select(text_column("lang"), text_column("source"), text_column())
    partials = texts.mapInArrow(pre_aggregate, STRIPE_SCHEMA).repartition(
        "lang", "term"
    )
    return partials.sortWithinPartitions("term", "lang").mapInArrow(
        merge_sorted, STRIPE_SCHEMA
    )


class _Stripes(NamedTuple):
    """Columnar stripes. The last three fields have one entry per *cell*, a (stripe, source) pair."""

    langs: pa.DictionaryArray
    terms: pa.Array
    documents: np.ndarray
    stripes: np.ndarray
    sources: pa.DictionaryArray
    counts: np.ndarray

    @classmethod
    def of_documents(cls, batch: pa.RecordBatch) -> "_Stripes":
        data, offsets = arrow_to_ragged_bytes(batch["text"])
        words, word_to_doc = split_words(
            ragged_bytes_to_arrow(_BYTE_NORMALIZATION_TABLE[data], offsets).cast(
                pa.string()
            )
        )
        langs = batch["lang"].dictionary_encode()
        sources = batch["source"].dictionary_encode()
        stripe_ids, unique_idx = _factorize_keys(langs.take(word_to_doc), words)
        # Aggregate by (stripe, document), so each document counts once per term in `documents`.
        term_doc_keys, counts = np.unique(
            stripe_ids * len(batch) + word_to_doc, return_counts=True
        )
        stripe_ids, doc_idx = np.divmod(term_doc_keys, len(batch))
        cells = _sum_cells(stripe_ids, sources.take(doc_idx), counts)
        return cls(
            langs.take(word_to_doc[unique_idx]),
            words.take(unique_idx),
            np.bincount(stripe_ids),
            *cells,
        )

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> "_Stripes":
        return cls(
            batch["lang"].dictionary_encode(),
            batch["term"],
            batch["documents"].to_numpy(),
            np.repeat(
                np.arange(len(batch)), batch["counts"].value_lengths().to_numpy()
            ),
            batch["sources"].flatten().dictionary_encode(),
            batch["counts"].flatten().to_numpy(),
        )

    @classmethod
    def merged(cls, parts: list["_Stripes"]) -> "_Stripes":
        """Sum stripes by (language, term), keeping keys in order of first appearance."""
        langs, terms, documents, stripes, sources, counts = zip(*parts)
        offsets = np.cumsum([0, *map(len, terms)])
        langs, terms, sources = map(pa.concat_arrays, (langs, terms, sources))
        key_ids, unique_idx = _factorize_keys(langs, terms)
        doc_freqs = np.zeros(len(unique_idx), np.int64)
        np.add.at(doc_freqs, key_ids, np.concatenate(documents))
        stripe_ids = np.concatenate(
            [key_ids[local_ids + offset] for local_ids, offset in zip(stripes, offsets)]
        )
        cells = _sum_cells(stripe_ids, sources, np.concatenate(counts))
        return cls(langs.take(unique_idx), terms.take(unique_idx), doc_freqs, *cells)

    def to_rows(self) -> pa.RecordBatch:
        offsets = pa.array(
            np.searchsorted(self.stripes, np.arange(len(self.terms) + 1)), pa.int32()
        )
        return pa.record_batch(
            {
                "lang": self.langs.dictionary_decode(),
                "term": self.terms,
                "documents": self.documents,
                "sources": pa.ListArray.from_arrays(
                    offsets, self.sources.dictionary_decode()
                ),
                "counts": pa.ListArray.from_arrays(offsets, self.counts),
            }
        )


def _factorize_keys(
    langs: pa.DictionaryArray, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode (language, term) keys. Return each row's key id and a row index per key."""
    term_ids = terms.dictionary_encode().indices.to_numpy().astype(np.int64)
    encoded = pa.array(
        term_ids * len(langs.dictionary) + langs.indices.to_numpy()
    ).dictionary_encode()
    key_ids = encoded.indices.to_numpy().astype(np.int64)
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[key_ids] = np.arange(len(key_ids))
    return key_ids, unique_idx


def _sum_cells(
    stripe_ids: np.ndarray, sources: pa.DictionaryArray, counts: np.ndarray
) -> tuple:
    """Sum counts by (stripe, source) and return the cells sorted by stripe."""
    keys = stripe_ids * len(sources.dictionary) + sources.indices.to_numpy()
    order = np.argsort(keys)
    group_starts = np.flatnonzero(is_group_start(keys[order]))
    cell_idx = order[group_starts]
    return (
        stripe_ids[cell_idx],
        sources.take(cell_idx),
        np.add.reduceat(counts[order], group_starts),
    )


def _filter_frequent_terms(batch: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    return batch.filter(batch["documents"].to_numpy() >= min_documents)


def _split_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + _BATCH_ROWS]
        for start in range(0, len(batch), _BATCH_ROWS)
    )
