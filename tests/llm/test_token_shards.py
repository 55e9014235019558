"""Test that token shards and their wavelet matrices round-trip losslessly."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from jobloom.llm.queries import TOKENIZER, token_shards
from jobloom.llm.token_shards import TokenShards
from jobloom.llm.tokenizing import TextEncoder, tokenizer_file
from jobloom.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    make_dataframe,
    load_dataset_rows,
    make_edge_case_documents,
)
from tests.support.tables import assert_rows, require_data_folder

CHARACTERS = " \n\t\v\x1c\x85\xa0'sSΣİéÉßÿ×1!.#😀"
PIECES = [*CHARACTERS, "\N{COMBINING ACUTE ACCENT}", "<|endoftext|>", "word"]


def reference_token_ids(texts, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=60)
@example(list(range(256)), 2)
@example(list(range(70_000, -1, -1)), 1)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255, 256, 49_407, 70_000])), st.integers(1, 9)
)
def test_wavelet_matrix_queries_match_original_sequence(ids, repeats):
    ids = np.array(ids * repeats, np.uint32)
    source_matrix = WaveletMatrix.of(ids)
    matrix = WaveletMatrix(source_matrix.data, len(ids), source_matrix.alphabet)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == ids.tolist()
    )
    for token in (-1, 0, 2, 3, 256, 70_000, 2**20):
        positions = [
            position for position, value in enumerate(ids.tolist()) if value == token
        ]
        assert (matrix.count(token), matrix.occurrences(token).tolist()) == (
            len(positions),
            positions,
        )


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    rng = np.random.default_rng(7)
    texts = ["".join(rng.choice(PIECES, n % 12)) for n in range(3000)]
    with open(tokenizer_file(name), encoding="utf-8") as definition_file:
        encoder = TextEncoder(definition_file.read())
    for batch in (texts[:2000], ["", " "], texts[1000:]):
        assert encoder.encode(pa.array(batch)).to_pylist() == reference_token_ids(
            batch, name
        )


def test_dataset_documents_round_trip_through_shards(spark):
    rows = sorted(load_dataset_rows(size="sf0.001"))
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(row[1] for row in rows)
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (r[0], start, len(ids), zlib.crc32(ids))
        for r, start, ids in zip(rows, starts, encoded)
    ]
    assert_rows(token_shards(spark, require_data_folder("sf0.001")), expected)


def test_edge_case_documents_in_small_shards_support_read_count_and_search(
    spark, tmp_path
):
    rows = make_edge_case_documents()
    shards = TokenShards(spark, str(tmp_path))
    shards.write(
        make_dataframe(spark, rows),
        tokenizer_file(TOKENIZER),
        end_id=2,
        shard_tokens=100,
    )
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 3

    stored_rows = shards.documents().orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = [
        (row[0], [*ids, 2])
        for row, ids in zip(rows, reference_token_ids(row[1] for row in rows))
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        *sorted(r[0] for r in rows if r[0] is not None),
    ]

    doc_tokens = [
        (doc_id, offset, token)
        for doc_id, ids in actual
        for offset, token in enumerate(ids)
    ]
    token_rows = [
        (position, *doc_token) for position, doc_token in enumerate(doc_tokens)
    ]
    assert [row.start for row in stored_rows] == [
        position for position, _, offset, _ in token_rows if offset == 0
    ]
    assert_rows(
        shards.access(len(token_rows) - 900, len(token_rows) + 9), token_rows[-900:]
    )
    assert_rows(shards.occurrences(2), [row[:3] for row in token_rows if row[3] == 2])
    assert_rows(shards.count([2, 2, 60_000]), [(2, len(rows)), (60_000, 0)])


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    columns = lit(1).alias("doc_id"), lit("word").alias("text")
    shards = TokenShards(session, str(tmp_path))
    shards.write(
        session.range(0, 90, 1, 3).select(*columns), tokenizer_file(TOKENIZER), end_id=2
    )
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) == 3
    assert_rows(shards.documents().drop("ids"), [(1, 2 * n) for n in range(90)])


def test_empty_input_returns_no_rows(spark, tmp_path):
    shards = TokenShards(spark, str(tmp_path))
    shards.write(make_dataframe(spark, []), tokenizer_file(TOKENIZER), end_id=2)
    assert shards.documents().collect() == shards.count([2]).collect() == []
