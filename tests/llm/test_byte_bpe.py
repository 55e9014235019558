"""Tests for TreeCodec: tiktoken parity and algebraic properties of join. All text is synthetic."""

import base64
import hashlib
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm.bpe_tree import TreeCodec
from jobloom.llm.byte_bpe import ByteBpe
from jobloom.llm.byte_vocabulary import SPLIT_PATTERN, ByteVocabulary
from jobloom.llm.queries import BYTE_RANKS, bpe_round_trip
from jobloom.llm.ragged import Ragged
from jobloom.llm.word_memo import WordTokenCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    load_dataset_rows,
    require_tokenizer,
    make_edge_case_documents,
)
from tests.support.tables import assert_rows, require_data_folder


@cache
def vocabulary():
    return ByteVocabulary.from_ranks(Path(require_tokenizer(BYTE_RANKS)).read_bytes())


def make_tiktoken_encoding(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library():
    lines = Path(require_tokenizer(BYTE_RANKS)).read_bytes().splitlines()
    return make_tiktoken_encoding(base64.b64decode(line.split()[0]) for line in lines)


def ragged_to_lists(ragged):
    return ragged.to_lists().to_pylist()


def encode_byte_strings(codec, *strings):
    return codec.encode_bytes(pa.array(strings, pa.large_binary()))


@settings(deadline=None, max_examples=80)
@given(st.lists(EDGE_CASE_TEXTS, max_size=5), st.sampled_from([1, 3, 8, 100]))
def test_matches_tiktoken_and_round_trips_for_any_leaf_size(texts, leaf_size):
    codec = TreeCodec(vocabulary(), leaf_size, leaf_size)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ragged_to_lists(ids) == [library().encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=30)
@given(*[st.text("aeth -", max_size=12).map(str.encode)] * 3)
def test_join_is_associative_and_has_identity(first, second, third):
    codec = TreeCodec(vocabulary())
    a, b, c, empty = (
        encode_byte_strings(codec, part) for part in (first, second, third, b"")
    )
    expected = ragged_to_lists(vocabulary().merge(pa.array([first + second + third])))
    assert (
        ragged_to_lists(codec.join(codec.join(a, b), c))
        == ragged_to_lists(codec.join(a, codec.join(b, c)))
        == expected
    )
    assert (
        ragged_to_lists(codec.join(a, empty))
        == ragged_to_lists(codec.join(empty, a))
        == ragged_to_lists(a)
    )


@pytest.mark.parametrize("seed", range(8))
def test_matches_tiktoken_with_random_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    words = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *words]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    codec = TreeCodec(ByteVocabulary.from_ranks(b"\n".join(lines)), leaf_bytes=2)
    texts = ["".join(rng.choices("abc", k=length)) for length in range(150)]
    texts += [word.decode() * repeats for word in words for repeats in (1, 40)]
    expected = make_tiktoken_encoding(tokens).encode_ordinary_batch(texts)
    assert ragged_to_lists(codec.encode(pa.array(texts))) == expected


def test_boundary_merge_can_propagate_to_end_of_sequence():
    tokens = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    codec = TreeCodec(ByteVocabulary(tokens, [(97, 97, 0, 256)], whole_pieces=False))
    left = encode_byte_strings(codec, b"aaa")
    right = encode_byte_strings(codec, b"a" * 1001)
    assert ragged_to_lists(codec.join(left, right)) == [[256] * 502]


def test_cached_words_are_not_reencoded_until_evicted():
    codec, encode_calls = TreeCodec(vocabulary()), []

    def encode_words(words):
        encode_calls.append(words.to_pylist())
        return codec.encode_bytes(words)

    word_cache = WordTokenCache(encode_words, limit=50)
    for text in ("one two two", "one two three " + "long" * 9, "one two"):
        assert ragged_to_lists(word_cache.encode(pa.array([text]))) == [
            library().encode_ordinary(text)
        ]
    assert encode_calls == [
        [b"one", b" two"],
        [b" three", b" " + b"long" * 9],
        [b"one", b" two"],
    ]


def test_edge_case_documents_round_trip(spark):
    rows = [
        *make_edge_case_documents(),
        (8, "ab" * 9000),
        (9, " " * 9001 + "x"),
        (10, "<|endoftext|>"),
    ]
    tokenizer = ByteBpe(spark, require_tokenizer(BYTE_RANKS))
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    expected = [
        (doc_id, library().encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_rows(
        tokenizer.decode(tokenizer.encode(make_dataframe(spark, rows))), expected
    )
    assert tokenizer.decode(tokenizer.encode(make_dataframe(spark, []))).collect() == []


def test_decode_preserves_other_columns_and_rejects_unknown_ids(spark):
    tokenizer = ByteBpe(spark, require_tokenizer(BYTE_RANKS))
    partial_utf8_ids = [library().encode_single_token(b"\xc3")]
    schema = "`a.b` int, decoded string, ids array<long>"
    df = spark.createDataFrame(
        [(1, "old", None), (None, "old", partial_utf8_ids)], schema
    )
    assert_rows(
        tokenizer.decode(df), [(1, None, b""), (None, partial_utf8_ids, b"\xc3")]
    )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        TreeCodec(vocabulary()).decode(Ragged.of(pa.array([[10**6]])))


def test_round_trip_query_matches_tiktoken_on_dataset(spark):
    def compute_digests(text):
        ids = library().encode_ordinary(text)
        hash_inputs = ",".join(map(str, ids)), text
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    expected = [
        (doc_id, *compute_digests(text or ""))
        for doc_id, text, *_ in load_dataset_rows()
    ]
    assert_rows(bpe_round_trip(spark, require_data_folder()), expected)
