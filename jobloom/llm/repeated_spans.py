"""Exact substring deduplication: remove long byte strings repeated in a corpus by suffix sorting.

A window is the first `length` bytes of a suffix. Equal windows are adjacent in a suffix array,
which `difference_cover` builds one bucket at a time. Spark co-locates equal windows in the same
task without creating a row per suffix:

1. A window's *anchor* is the minimum hash of its substrings of some shorter width. Equal windows
   share an anchor, as do runs of adjacent windows, so each run is shuffled as one chunk of text.
2. Anchors are counted first. A run with a unique anchor has nothing to be compared against, so
   only the other runs are extracted from their texts, grouped by anchor and sorted.
3. A skewed anchor may have too many chunks for one task, e.g. for a passage quoted by a third of
   the corpus. Its chunks are deduplicated and then processed recursively with wider anchors.
   The maximum width is the full window, which leaves only a few distinct chunks per anchor.

Hashes are only used to partition the chunks. Window equality is checked on the actual bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sort_array, struct

from jobloom.llm.anchors import RUNS_SCHEMA, find_runs
from jobloom.llm.arrays import (
    Batches,
    is_in_duplicate_group,
    merge_spans,
    concat_ranges,
    split_batches,
    align_batches_to_groups,
)
from jobloom.llm.corpus import (
    zstd_compress,
    content_key,
    id_column,
    row_key,
    text_column,
)
from jobloom.llm.difference_cover import SuffixSorter
from jobloom.operators.keyed import (
    lookup_join,
    bloom_filter_include,
    repartition_for_fanout,
)
from jobloom.sources.storage import materialize

_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary, "
    "has_repeats boolean"
)
_BATCH_BYTES = 512 * 1024


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 400,
    flag_length: int | None = None,
    anchor_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove repeated byte spans from each row of (`doc_id`, `text`).

    Returns (`doc_id`, `n_bytes`, `spans`, `kept`, `has_repeats`) for every input row.

    A byte of the UTF-8 text is removed if it is in a `length`-byte window that also occurs
    elsewhere, in the same text or another. All occurrences are removed, and matches never cross
    text boundaries. `spans` lists the maximal removed [`start`, `stop`) ranges. `kept` is the
    remaining text; it is binary because a span may end inside a character. An anchor whose chunks
    total more than `anchor_bytes` is treated as skewed and split.

    `has_repeats` is true if the text contains a repeated string of `flag_length` bytes, which
    defaults to `length`. A smaller value flags duplicated passages that are too short to remove.

    Null text is treated as empty, and texts are never truncated. Null ids pass through. A duplicate
    row counts as another occurrence of its text. No occurrence is preferred, so no tie-breaking is
    needed. Other columns are ignored, and empty input gives an empty result.
    """
    flag_length = length if flag_length is None else flag_length
    if not 1 <= flag_length <= length:
        raise ValueError("lengths must be positive, and flag_length at most length")
    texts = docs.select(
        id_column(), row_key(), text_column().cast("binary").alias("data")
    )
    weighted_texts = texts.select("key", "data", lit(1).cast("long").alias("copies"))
    spans = _find_repeated_spans(weighted_texts, length, _widths(length), anchor_bytes)
    doc_spans = spans.groupBy("key").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    if flag_length < length:
        doc_spans = materialize(doc_spans)
        flagged_keys = doc_spans.select("key")
        short_spans = _find_repeated_spans(
            weighted_texts,
            flag_length,
            _widths(flag_length),
            anchor_bytes,
            flagged_keys,
        )
        flag_only_keys = (
            short_spans.select("key").distinct().join(flagged_keys, "key", "left_anti")
        )
        doc_spans = doc_spans.unionByName(flag_only_keys, allowMissingColumns=True)
    compressed = texts.select("doc_id", "key", zstd_compress("data").alias("packed"))
    joined = lookup_join(
        compressed, doc_spans.withColumn("has_repeats", lit(True)), ["key"]
    )
    return joined.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _widths(length: int) -> list[int]:
    return sorted({max(1, length // 4), length - length // 16, length})


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    widths: Sequence[int],
    anchor_bytes: int,
    flagged_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the repeated spans (`key`, `start`, `stop`) in rows of (`key`, `data`, `copies`).

    Repeats shared only among `flagged_keys` are not searched for.
    """
    chunks = _find_candidate_chunks(
        texts, length, widths[0], anchor_bytes, flagged_keys
    )
    spans = _find_spans_by_anchor(chunks.filter(~col("crowded")), length)
    skewed_chunks = chunks.filter("crowded")
    if skewed_chunks.isEmpty():
        return spans

    deduped = skewed_chunks.groupBy("anchor", "data").agg(
        F.sum("copies").alias("copies")
    )
    deduped = materialize(deduped.withColumn("key", content_key("data")))
    if len(widths) > 1:
        chunk_spans = _find_repeated_spans(
            deduped.drop("anchor"), length, widths[1:], anchor_bytes
        )
    else:
        chunk_spans = _find_spans_by_anchor(
            deduped.withColumn("offset", lit(0).cast("long")), length
        )
    chunk_offsets = skewed_chunks.select(
        content_key("data").alias("content"), "key", "offset"
    )
    joined = lookup_join(
        chunk_offsets,
        chunk_spans.distinct().toDF("content", "start", "stop"),
        ["content"],
        "inner",
    )
    shifted_bounds = [
        (col(name) + col("offset")).alias(name) for name in ("start", "stop")
    ]
    return spans.unionByName(joined.select("key", *shifted_bounds))


def _find_candidate_chunks(
    texts: DataFrame,
    length: int,
    width: int,
    anchor_bytes: int,
    flagged_keys: DataFrame | None,
) -> DataFrame:
    """Return the bytes and text offset of each run whose anchor occurs more than once."""
    runs = materialize(
        texts.mapInArrow(partial(find_runs, length=length, width=width), RUNS_SCHEMA)
    )
    shared_anchors = materialize(
        runs.groupBy("anchor")
        .agg(
            F.sum("weight").alias("weight"),
            (F.sum("size") > anchor_bytes).alias("crowded"),
        )
        .filter(col("weight") > 1)
    )
    runs = bloom_filter_include(runs, shared_anchors.select("anchor"))
    if flagged_keys is not None:
        pending_anchors = (
            lookup_join(runs, flagged_keys, ["key"], "left_anti")
            .select("anchor")
            .distinct()
        )
        shared_anchors = shared_anchors.join(pending_anchors, "anchor")
    candidate_runs = materialize(
        lookup_join(
            runs.drop("weight"), shared_anchors.drop("weight"), ["anchor"], "inner"
        )
        .groupBy("key")
        .agg(sort_array(collect_set(struct("offset", "size", "anchor", "crowded"))))
        .toDF("key", "runs")
    )
    candidate_texts = bloom_filter_include(texts, candidate_runs.select("key"))
    compressed = candidate_texts.select(
        "key", "copies", zstd_compress("data").alias("packed")
    )
    schema = "key binary, copies long, offset long, anchor long, crowded boolean, data binary"
    return materialize(
        lookup_join(compressed, candidate_runs, ["key"], "inner").mapInArrow(
            _extract_chunks, schema
        )
    )


def _find_spans_by_anchor(chunks: DataFrame, length: int) -> DataFrame:
    def find_partition_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
        sorter = SuffixSorter(length)
        for batch in align_batches_to_groups(
            split_batches(batches, "data", _BATCH_BYTES), "anchor"
        ):
            yield _find_batch_repeats(batch, sorter)

    partitioned = repartition_for_fanout(
        chunks.select("anchor", "key", "offset", "copies", "data"), "anchor"
    )
    schema = "key binary, start long, stop long"
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        find_partition_spans, schema
    )


def _extract_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches(batches, "packed", _BATCH_BYTES):
        chunks = []
        for compressed, runs in zip(batch["packed"], batch["runs"]):
            text = decompress(compressed.as_py())
            offsets, sizes = (
                runs.values.field(name).to_pylist() for name in ("offset", "size")
            )
            chunks += [
                text[offset : offset + size] for offset, size in zip(offsets, sizes)
            ]
        runs, row_idx = batch["runs"].flatten(), pc.list_parent_indices(batch["runs"])
        yield pa.record_batch(
            {name: batch[name].take(row_idx) for name in ("key", "copies")}
            | {name: runs.field(name) for name in ("offset", "anchor", "crowded")}
            | {"data": pa.array(chunks, pa.binary())}
        )


def _find_batch_repeats(batch: pa.RecordBatch, sorter: SuffixSorter) -> pa.RecordBatch:
    """Sort the windows of the distinct chunks and return the repeated spans for each input row."""
    encoded = batch["data"].dictionary_encode()
    chunk_ids = encoded.indices.to_numpy()
    # A separator byte stops spans of adjacent chunks from merging. No window includes it.
    text = b"\0".join(encoded.dictionary.to_pylist())
    sizes = pc.binary_length(encoded.dictionary).to_numpy().astype(np.int64)
    chunk_offsets = np.append(0, np.cumsum(sizes + 1))
    window_counts = sizes - sorter.depth + 1
    starts = concat_ranges(chunk_offsets[:-1], window_counts)

    is_repeated = np.zeros(len(text), bool)
    is_repeated[starts] = np.repeat(
        np.bincount(chunk_ids, batch["copies"].to_numpy()) > 1, window_counts
    )
    for suffixes, group_start_mask in sorter.sorted_buckets(text, starts):
        is_repeated[suffixes[is_in_duplicate_group(group_start_mask)]] = True

    positions = np.flatnonzero(is_repeated)
    span_starts, span_stops = merge_spans(positions, positions + sorter.depth)
    first_span = np.searchsorted(span_starts, chunk_offsets)
    span_counts = np.diff(first_span)[chunk_ids]
    row_idx = np.repeat(np.arange(len(batch)), span_counts)
    span_idx = concat_ranges(first_span[chunk_ids], span_counts)
    shift = (batch["offset"].to_numpy() - chunk_offsets[chunk_ids])[row_idx]
    shifted_bounds = {
        "start": span_starts[span_idx] + shift,
        "stop": span_stops[span_idx] + shift,
    }
    return pa.record_batch({"key": batch["key"].take(row_idx), **shifted_bounds})


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches(batches, "packed", _BATCH_BYTES):
        sizes, removed_spans, cleaned_texts = [], [], []
        for compressed, spans in zip(batch["packed"], batch["spans"]):
            text, starts, stops = decompress(compressed.as_py()), [], []
            if spans.is_valid:
                starts, stops = (bounds.to_numpy() for bounds in spans.values.flatten())
                order = np.argsort(starts)
                starts, stops = merge_spans(starts[order], stops[order])
            sizes.append(len(text))
            removed_spans.append(list(zip(starts, stops)))
            cleaned_texts.append(
                b"".join(text[a:b] for a, b in zip([0, *stops], [*starts, len(text)]))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "spans": pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
                "kept": pa.array(cleaned_texts, pa.binary()),
                "has_repeats": batch["has_repeats"].fill_null(False),
            }
        )
