"""Shuffle-free byte-level BPE encoding and decoding for DataFrames.

Token ids match tiktoken's output for the same ranks. See `bpe_tree` for the algorithm.
"""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.llm.bpe_tree import TreeCodec
from jobloom.llm.byte_vocabulary import ByteVocabulary
from jobloom.llm.corpus import id_column, text_column
from jobloom.llm.ragged import Ragged
from jobloom.llm.tasks import WorkerCache, add_columns, derive_columns

_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_IDS = 1024 * 1024


class ByteBpe:
    """Tokenizer loaded from a tiktoken ranks file. Only the driver needs access to the file."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, leaf_bytes: int = 8
    ) -> None:
        self._codec = WorkerCache(
            spark, _codec, Path(ranks_path).read_bytes(), leaf_bytes
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Encode each (`doc_id`, `text`) row as (`doc_id`, `ids`), without special tokens.

        Null or empty text produces no ids. Long texts and words are never truncated. Rank ties are
        broken by merging the leftmost pair first. Null document ids and duplicate rows are
        preserved, other columns are ignored, and empty input produces an empty result.
        """
        get_codec = self._codec

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            return [get_codec().encode(texts).to_lists()]

        return derive_columns(
            docs_df,
            [id_column()],
            text_column(),
            encode_batch,
            "ids array<int>",
            _BATCH_BYTES,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids` into a `decoded` column, replacing any existing column of that name.

        The output is binary because a slice of ids may end mid-character. Null or empty `ids`
        produce no bytes. A null or unknown id within the array fails the job.
        """
        get_codec = self._codec

        def decode_batch(ids: pa.Array) -> list[pa.Array]:
            return [get_codec().decode(Ragged.of(ids)).cast(pa.binary())]

        ids = col("ids").cast("array<int>")
        return add_columns(encoded_df, ids, decode_batch, "decoded binary", _BATCH_IDS)


def _codec(definition: bytes, leaf_bytes: int) -> TreeCodec:
    return TreeCodec(ByteVocabulary.from_ranks(definition), leaf_bytes)
