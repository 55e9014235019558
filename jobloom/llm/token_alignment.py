"""Align two tokenizers on a corpus, and measure how well their vocabularies map onto each other.

A text is split into *groups* at the byte offsets where both tokenizers end a token. Within a group,
every A token is *linked* to every B token. Texts are tokenized and aligned once, by `token_windows`.
Later steps read the packed alignments without shuffling them. Links are never exploded into rows:
each task pre-aggregates them into distinct id pairs with counts.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
)

from jobloom.llm.arrays import (
    Batches,
    concat_ranges,
    slices_by_size,
    split_batches,
    is_group_start,
)
from jobloom.llm.corpus import id_column, text_column
from jobloom.llm.ragged import Ragged, spell
from jobloom.llm.tasks import WorkerCache, add_columns, derive_columns, quoted
from jobloom.llm.token_windows import (
    ID_SHIFT,
    LAST,
    SIDE_B,
    WindowAligner,
    pack_codes,
    unpack_codes,
)
from jobloom.operators.keyed import lookup_join
from jobloom.sources.storage import materialize

# An id pair is packed into a single integer key, with this many bits per id.
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1
_PAIR_MASK = (1 << 2 * _ID_BITS) - 1

_TEXT_BATCH_BYTES = 2 * 1024 * 1024
_PACKED_BATCH_BYTES = 512 * 1024
_LINK_BATCH_SIZE = 1 << 20
_MAX_BUFFERED_PAIRS = 1 << 21

_ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, alignment binary"
_RARE_PAIRS_TYPE = pa.list_(pa.struct({"pair": pa.int64(), "links": pa.int64()}))
_SCORE_SCHEMA = (
    "n_best long, count_sum long, rare array<struct<pair: long, links: long>>"
)


def align_tokens(
    docs: DataFrame, byte_level_path: str, sentencepiece_path: str
) -> DataFrame:
    """Return (`doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `alignment`) per (`doc_id`, `text`) row.

    Tokenizer A is a byte-level BPE file for the `tokenizers` library, and B is a SentencePiece
    model. Both encode the text with a leading space and treat special token strings as plain text.
    `alignment` holds the packed groups used by the other functions in this module. Persist the
    result if more than one of them reads it.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it
    exactly. Texts are never truncated. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input produces an empty result.
    """
    model_bytes = (
        Path(path).read_bytes() for path in (byte_level_path, sentencepiece_path)
    )
    aligner = WorkerCache(docs.sparkSession, WindowAligner, *model_bytes)

    def align_batch(texts: pa.Array) -> list:
        codes = aligner().align(texts)
        if codes.values.max(initial=0) >> ID_SHIFT > _ID_MASK:
            raise ValueError(f"token ids must fit {_ID_BITS} bits")
        group_sides, group_offsets = _split_alignment_groups(codes)
        a_sizes = group_sides.sizes[::2]
        b_sizes = group_sides.sizes[1::2]
        n_a, n_b, n_links = (
            Ragged(n, group_offsets).sums()
            for n in (a_sizes, b_sizes, a_sizes * b_sizes)
        )
        return [n_a, n_b, np.diff(group_offsets), n_links, pack_codes(codes)]

    return derive_columns(
        docs,
        [id_column()],
        text_column(),
        align_batch,
        _ALIGNMENT_SCHEMA,
        _TEXT_BATCH_BYTES,
    )


def format_alignment_groups(alignments: DataFrame) -> DataFrame:
    """Add a `groups` column that formats each `alignment` as `a1,a2|b1;a3|b2,b3` with decimal ids."""
    formatter = WorkerCache(alignments.sparkSession, _CodeFormatter)

    def format_batch(packed: pa.Array) -> list[pa.Array]:
        return [formatter().of(unpack_codes(packed))]

    return add_columns(
        alignments, col("alignment"), format_batch, "groups string", _PACKED_BATCH_BYTES
    )


def count_links(alignments: DataFrame) -> DataFrame:
    """Return (`a_id`, `b_id`, `documents`, `is_best`) for every linked id pair.

    `documents` is the number of rows that link the pair, including duplicate rows. `is_best` marks
    the pairs with the highest count for their A id, including ties. The number of rows per id is
    bounded by the vocabulary sizes rather than the corpus size.
    """
    partial_counts = alignments.select("alignment").mapInArrow(
        _count_pairs, "pair long, documents long"
    )
    pair_counts = partial_counts.groupBy("pair").agg(
        F.sum("documents").alias("documents")
    )
    link_counts = materialize(
        pair_counts.select(
            shiftright("pair", _ID_BITS).cast("int").alias("a_id"),
            col("pair").bitwiseAND(_ID_MASK).cast("int").alias("b_id"),
            "documents",
        )
    )
    max_counts = link_counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    is_best = (col("documents") == col("highest")).alias("is_best")
    return lookup_join(link_counts, max_counts, ["a_id"], "inner").select(
        *link_counts.columns, is_best
    )


def score_links(
    alignments: DataFrame, link_counts: DataFrame, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Replace `alignment` with `n_best` and `count_sum`, using the output of `count_links`.

    `n_best` is the number of links whose pair is marked `is_best`, and `count_sum` is the sum of
    `documents` over all of the row's links. Pairs missing from `link_counts` contribute zero. The
    `max_broadcast_pairs` most frequent pairs are broadcast, at 17 bytes each. The rest go through
    a shuffle join, which therefore has no hot keys.
    """
    pair_counts = link_counts.select(_pair_key().alias("pair"), "documents", "is_best")
    top_pairs = (
        pair_counts.orderBy(desc("documents"), "pair")
        .limit(max_broadcast_pairs)
        .toArrow()
    )
    scorer = WorkerCache(
        alignments.sparkSession, _CommonPairScorer, *map(np.asarray, top_pairs.columns)
    )

    def score_batch(packed: pa.Array) -> list:
        return scorer().score(unpack_codes(packed))

    passthrough_columns = alignments.drop("alignment", "n_best", "count_sum").columns
    row = struct(*map(quoted, passthrough_columns)).alias("row")
    partial_scores = derive_columns(
        alignments,
        [row],
        col("alignment"),
        score_batch,
        _SCORE_SCHEMA,
        _PACKED_BATCH_BYTES,
    )
    # Materialize so that both downstream branches see the same generated row ids.
    scored = materialize(
        partial_scores.withColumn("number", monotonically_increasing_id())
    )
    rare_links = lookup_join(
        scored.select("number", inline("rare")), pair_counts, ["pair"], "inner"
    )
    rare_scores = rare_links.groupBy("number").agg(
        F.sum(col("links") * col("is_best").cast("int")).alias("more_n_best"),
        F.sum(col("links") * col("documents")).alias("more_count_sum"),
    )
    totals = (
        (col(name) + coalesce(f"more_{name}", lit(0))).alias(name)
        for name in ("n_best", "count_sum")
    )
    return scored.join(rare_scores, "number", "left").select("row.*", *totals)


def _pair_key() -> Column:
    return shiftleft(col("a_id").cast("long"), _ID_BITS) + col("b_id")


def _split_alignment_groups(codes: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each group's A ids and B ids as alternating lists, and each text's group offset."""
    offsets = np.append(0, np.flatnonzero(codes.values & LAST) + 1)
    return (
        Ragged(codes.values >> ID_SHIFT, offsets),
        np.searchsorted(offsets, codes.bounds) // 2,
    )


def _iter_link_batches(
    codes: Ragged,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text index, pair key, link count) arrays in size-limited batches, in text order.

    Ids are deduplicated within a group before pairing, so the cost of a long group depends only
    on its distinct ids.
    """
    group_sides, group_offsets = _split_alignment_groups(codes)
    keys = (
        np.repeat(np.arange(len(group_sides.sizes)) << _ID_BITS, group_sides.sizes)
        | group_sides.values
    )
    keys, counts = np.unique(keys, return_counts=True)
    side_indices = keys >> _ID_BITS
    ids = keys & _ID_MASK
    offsets = np.append(np.flatnonzero(is_group_start(side_indices)), len(side_indices))
    group_to_text = np.repeat(np.arange(len(codes.sizes)), np.diff(group_offsets))

    a_indices = np.flatnonzero(~side_indices & 1)
    b_starts = offsets[side_indices[a_indices] + 1]
    b_sizes = offsets[side_indices[a_indices] + 2] - b_starts
    for chunk in slices_by_size(b_sizes, _LINK_BATCH_SIZE):
        a = np.repeat(a_indices[chunk], b_sizes[chunk])
        b = concat_ranges(b_starts[chunk], b_sizes[chunk])
        yield group_to_text[side_indices[a] >> 1], ids[a] << _ID_BITS | ids[b], counts[
            a
        ] * counts[b]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[is_group_start(values)]


def _count_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("pair", use_threads=False)
        totals = groups.aggregate([("documents", "sum")])
        return pa.table({"pair": totals["pair"], "documents": totals["documents_sum"]})

    buffer = []
    for batch in split_batches(batches, "alignment", _PACKED_BATCH_BYTES):
        seen = np.empty(0, np.int64)
        for text_indices, pair_keys, _ in _iter_link_batches(
            unpack_codes(batch["alignment"])
        ):
            seen = _deduplicate_sorted(
                np.append(seen, text_indices << 2 * _ID_BITS | pair_keys)
            )
        pairs, doc_counts = np.unique(seen & _PAIR_MASK, return_counts=True)
        buffer.append(pa.table({"pair": pairs, "documents": doc_counts}))
        if sum(map(len, buffer)) > _MAX_BUFFERED_PAIRS:
            buffer = [merge_counts(buffer)]
            if 2 * len(buffer[0]) > _MAX_BUFFERED_PAIRS:
                yield from buffer.pop().to_batches(1 << 16)
    if buffer:
        yield from merge_counts(buffer).to_batches(1 << 16)


class _CommonPairScorer:
    def __init__(
        self, pairs: np.ndarray, documents: np.ndarray, is_best: np.ndarray
    ) -> None:
        self._index = pd.Index(pairs)
        # A missing pair gets index -1, so append a zero-weight sentinel for it to read.
        self._worths = np.append(is_best, False), np.append(documents, 0)

    def score(self, codes: Ragged) -> list:
        """Return each text's two scores over common pairs, and the link counts of its rare pairs."""
        text_range = np.arange(len(codes.sizes) + 1)
        scores = np.zeros((2, len(codes.sizes)), np.int64)
        rare_links = [np.empty((3, 0), np.int64)]
        for text_indices, pair_keys, link_counts in _iter_link_batches(codes):
            pair_indices, offsets = self._index.get_indexer(pair_keys), np.searchsorted(
                text_indices, text_range
            )
            scores += [
                Ragged(link_counts * weights[pair_indices], offsets).sums()
                for weights in self._worths
            ]
            unmatched = np.flatnonzero(pair_indices < 0)
            rare_links.append(
                np.stack(
                    [
                        text_indices[unmatched],
                        pair_keys[unmatched],
                        link_counts[unmatched],
                    ]
                )
            )
        text_indices, pair_keys, link_counts = np.hstack(rare_links)
        entries = pa.StructArray.from_arrays(
            [pair_keys, link_counts], type=_RARE_PAIRS_TYPE.value_type
        )
        offsets = pa.array(np.searchsorted(text_indices, text_range), pa.int32())
        return [*scores, pa.ListArray.from_arrays(offsets, entries)]


class _CodeFormatter:
    """Formats codes using a lazily grown lookup table of decimal ids with trailing separators."""

    _SEPARATORS = {0: ",", LAST: "|", SIDE_B: ",", SIDE_B | LAST: ";"}

    def __init__(self) -> None:
        self._table = pa.array([], pa.large_binary())

    def of(self, codes: Ragged) -> pa.Array:
        if (max_code := int(codes.values.max(initial=0))) >= len(self._table):
            ids = range(1 << (max_code >> ID_SHIFT).bit_length())
            code_strings = (
                f"{token_id}{separator}"
                for token_id in ids
                for separator in self._SEPARATORS.values()
            )
            self._table = pa.array(code_strings, pa.large_string())
        return pc.utf8_rtrim(spell(codes, self._table).cast(pa.string()), ";")
