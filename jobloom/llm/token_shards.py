"""Store token ids as one wavelet matrix per shard, to read, count and search without full decoding.

    FOLDER/shards/part-*.zstd.parquet   one single-row file per shard
    FOLDER/index/                       the start position of each input partition or file split

A shard holds whole documents: their `doc_ids` and `lengths`, and the `alphabet` and `planes` of
their token ids. A token's position is its zero-based offset in the corpus, in document order.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    length,
    lpad,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from jobloom.llm.arrays import Batches, split_batches
from jobloom.llm.corpus import id_column, text_column
from jobloom.llm.tokenizing import TextEncoder
from jobloom.llm.wavelet import WaveletMatrix
from jobloom.operators.keyed import broadcast_if_small

_SHARD_SCHEMA = (
    "part string, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "alphabet array<long>, planes binary"
)
_INDEX_SCHEMA = "part string, part_start long"
_FILE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
}
_BATCH_BYTES = 5 * 1024 * 1024

# (input partition key, document id, token ids)
Document = tuple[str, int | None, np.ndarray]


class Shard:
    """A stored shard loaded into memory within a Spark task."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.start = row["start"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.bounds = np.append(0, np.cumsum(row["lengths"][0].values.to_numpy()))
        alphabet = row["alphabet"][0].values.to_numpy()
        self.matrix = WaveletMatrix(
            row["planes"][0].as_py(), int(self.bounds[-1]), alphabet
        )

    def locate(self, offsets: np.ndarray) -> dict:
        """Map shard offsets to their corpus `position`, `doc_id` and in-document offset (`place`)."""
        doc_indices = np.searchsorted(self.bounds, offsets, "right") - 1
        return {
            "position": self.start + offsets,
            "doc_id": self.doc_ids.take(doc_indices),
            "place": offsets - self.bounds[doc_indices],
        }


class TokenShards:
    """A folder of shards, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 22,
        keep_order: bool = False,
    ) -> None:
        """Tokenize each (`doc_id`, `text`) row, append `end_id`, and write the shards.

        Documents are sorted by ascending `doc_id`, nulls first, with ties broken by a text hash.
        With `keep_order`, there is no shuffle and the input order is preserved: part file order
        for file-based input, and partition order otherwise.

        A shard is flushed after the document that brings it to `shard_tokens`, so documents are
        never split. A null or empty text is encoded as just `end_id`. Duplicate rows are kept,
        other columns are ignored, and empty input produces no shards. The folder must be new.
        """
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        # Workers reuse a broadcast value across tasks, which also preserves the encoder's word cache.
        tokenizer_state = self.spark.sparkContext.broadcast({"definition": definition})

        def build_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
            return _build_shard_rows(
                _encode_documents(batches, tokenizer_state.value, end_id), shard_tokens
            )

        texts = (
            _partition_by_input_order(docs)
            if keep_order
            else _partition_by_doc_id(docs)
        )
        shards = texts.mapInArrow(build_shards, _SHARD_SCHEMA)
        shards.write.options(**_FILE_OPTIONS).parquet(f"{self.folder}/shards")

        # The unpartitioned window only processes one row per partition or file split.
        totals = self._stored().groupBy("part").agg(F.sum("n_tokens").alias("total"))
        part_start = F.sum("total").over(Window.orderBy("part")) - col("total")
        totals.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.folder}/index"
        )

    def documents(self) -> DataFrame:
        """Return (`doc_id`, `start`, `ids`) per document, with ids as little-endian 32-bit integers."""

        def decode_shard(shard: Shard) -> dict:
            buffers = [(4 * shard.bounds).astype(np.int32), shard.matrix.decode()]
            ids = pa.Array.from_buffers(
                pa.binary(), len(shard.doc_ids), [None, *map(pa.py_buffer, buffers)]
            )
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "ids": ids,
            }

        return _map_shards(
            self._placed(), decode_shard, "doc_id long, start long, ids binary"
        )

    def access(self, start: int, stop: int) -> DataFrame:
        """Return (`position`, `doc_id`, `place`, `token`) for stored positions in [start, stop)."""

        def read_tokens(shard: Shard) -> dict:
            bounds = np.clip(
                [start - shard.start, stop - shard.start], 0, shard.matrix.length
            )
            offsets = np.arange(*bounds)
            return {**shard.locate(offsets), "token": shard.matrix.access(offsets)}

        overlaps_range = (col("start") < stop) & (
            col("start") + col("n_tokens") > start
        )
        schema = "position long, doc_id long, place long, token long"
        return _map_shards(self._placed().filter(overlaps_range), read_tokens, schema)

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return (`token`, `count`) for each given token id, or no rows if there are no shards."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard) -> dict:
            counts = [shard.matrix.count(token_id) for token_id in distinct_ids]
            return {
                "token": pa.array(distinct_ids, pa.int64()),
                "count": pa.array(counts, pa.int64()),
            }

        counts = _map_shards(self._placed(), count_tokens, "token long, count long")
        return counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return (`position`, `doc_id`, `place`) for every occurrence of a token id."""

        def find_occurrences(shard: Shard) -> dict:
            return shard.locate(shard.matrix.occurrences(token_id))

        return _map_shards(
            self._placed(), find_occurrences, "position long, doc_id long, place long"
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _placed(self) -> DataFrame:
        index = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")
        indexed_shards = self._stored().join(broadcast_if_small(index), "part")
        return indexed_shards.withColumn("start", col("part_start") + col("offset"))


def _partition_by_doc_id(docs: DataFrame) -> DataFrame:
    sort_keys = ["doc_id", xxhash64("text")]
    # The source partition id lets duplicate rows spread across ranges and is stable across retries.
    rows = docs.select(id_column(), "text", spark_partition_id().alias("task"))
    sorted_docs = rows.repartitionByRange(*sort_keys, "task").sortWithinPartitions(
        *sort_keys
    )
    return sorted_docs.select(
        _padded_partition_id().alias("part"), "doc_id", text_column()
    )


def _partition_by_input_order(docs: DataFrame) -> DataFrame:
    """Give each file split a `part` key in input order, since Spark assigns splits to tasks by size."""
    try:
        metadata = docs.metadataColumn("_metadata")
        # Sort by path length first, because part file numbers can exceed their zero padding.
        split_key = (
            length(metadata["file_path"]),
            metadata["file_path"],
            metadata["file_block_start"],
        )
        part = format_string("%06d%s%020d%s", *split_key, _padded_partition_id()).alias(
            "part"
        )
        texts = docs.select(part, id_column(), text_column())
    except AnalysisException:
        return docs.select(
            _padded_partition_id().alias("part"), id_column(), text_column()
        )
    # Keep each part's rows contiguous even if they were shuffled after the scan.
    return texts.sortWithinPartitions("part", monotonically_increasing_id())


def _padded_partition_id() -> Column:
    return lpad(spark_partition_id().cast("string"), 10, "0")


def _map_shards(
    shards: DataFrame, read_shard: Callable[[Shard], dict], schema: str
) -> DataFrame:
    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield pa.record_batch(read_shard(Shard(batch.slice(row_index, 1))))

    return shards.mapInArrow(read_partition, schema)


def _encode_documents(
    batches: Batches, tokenizer_state: dict, end_id: int
) -> Iterator[Document]:
    if "encoder" not in tokenizer_state:
        tokenizer_state["encoder"] = TextEncoder(tokenizer_state["definition"])
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        encoded = tokenizer_state["encoder"].encode(batch["text"])
        # Arrow and NumPy use separate allocators, so their peak memory usage would otherwise add up.
        pa.default_memory_pool().release_unused()
        ids_per_doc = np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:]
        )
        for part, doc_id, ids in zip(
            batch["part"].to_pylist(), batch["doc_id"].to_pylist(), ids_per_doc
        ):
            yield part, doc_id, np.append(ids, np.uint32(end_id))


def _build_shard_rows(
    documents: Iterator[Document], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    for _, part_documents in groupby(documents, itemgetter(0)):
        buffer, offset, n_tokens = [], 0, 0
        for document in part_documents:
            buffer.append(document)
            n_tokens += len(document[-1])
            if n_tokens >= shard_tokens:
                yield _build_shard_row(buffer, offset)
                buffer = []
                offset = offset + n_tokens
                n_tokens = 0
        if buffer:
            yield _build_shard_row(buffer, offset)


def _build_shard_row(documents: list[Document], offset: int) -> pa.RecordBatch:
    parts, doc_ids, token_ids = zip(*documents)
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    return pa.record_batch(
        {
            "part": [parts[0]],
            "offset": [offset],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [list(map(len, token_ids))],
            "alphabet": [matrix.alphabet],
            "planes": [matrix.data],
        }
    )
