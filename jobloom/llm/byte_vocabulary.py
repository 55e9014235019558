"""Byte-level BPE vocabulary, pre-tokenization and the standard merge algorithm."""

import base64
import heapq
import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from jobloom.llm.ragged import (
    Ragged,
    sizes_to_offsets,
    ragged_bytes_to_arrow,
    arrow_to_ragged_bytes,
)

# Pre-tokenization pattern for GPT-2-style tokenizers. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE_RANK = np.iinfo(np.int32).max
_MATRIX_BYTES = 48


class ByteVocabulary:
    """BPE vocabulary built from token bytes and (left id, right id, rank, merged id) merge rules.

    If `whole_pieces` is set, a piece found in the vocabulary maps directly to that token,
    regardless of what the merge rules would produce.
    """

    def __init__(
        self, token_to_id: dict[bytes, int], merges: Sequence[tuple], whole_pieces: bool
    ):
        if missing := [byte for byte in range(256) if bytes([byte]) not in token_to_id]:
            raise ValueError(f"the vocabulary has no token for byte {missing[0]}")
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self.widths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self.whole_pieces = whole_pieces
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        left_ids, right_ids, ranks, merged_ids = (
            np.array(merges, np.int64).reshape(-1, 4).T
        )
        self._pairs = pd.Index(left_ids * len(self.tokens) + right_ids)
        # Looking up an unknown pair returns index -1, which selects this trailing sentinel.
        self._ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged_ids
        self._rank_of = None

    @classmethod
    def from_ranks(cls, definition: bytes) -> "ByteVocabulary":
        """Load a vocabulary from the contents of a tiktoken ranks file.

        Any two tokens whose concatenation is also a token can merge, using that token's rank.
        """
        lines = (line.split() for line in definition.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (ranks[token[:pos]], ranks[token[pos:]], rank, rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
            if token[:pos] in ranks and token[pos:] in ranks
        ]
        return cls(ranks, merges, whole_pieces=True)

    @classmethod
    def from_json(cls, definition: bytes) -> "ByteVocabulary":
        """Load a plain byte-level BPE vocabulary from Hugging Face `tokenizers` JSON.

        Special tokens are not handled separately.
        """
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_plain
            or pre_tokenizer.get("add_prefix_space")
            or config["normalizer"]
        ):
            raise ValueError("the tokenizer is not plain byte-level BPE")
        # Printable bytes map to themselves; the rest map to code points starting at U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
        vocab = model["vocab"]
        token_to_id = {
            token.translate(byte_decoder).encode("latin-1"): i
            for token, i in vocab.items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        ]
        return cls(token_to_id, merges, whole_pieces=model.get("ignore_merges", False))

    def merge(self, strings: pa.Array) -> Ragged:
        """Encode byte strings as token ids by merging the lowest-ranked pair, leftmost on ties.

        Sequences of equal length are stacked into a matrix to vectorize each merge step. This is
        quadratic in sequence length, so long strings use an equivalent heap-based algorithm.
        """
        dict_array = strings.dictionary_encode()
        data = arrow_to_ragged_bytes(dict_array.dictionary)
        ids = Ragged(self._byte_ids[data.values], data.bounds)
        sizes = data.sizes
        heap_rows = np.flatnonzero((sizes > _MATRIX_BYTES) | (sizes == 0))
        heap_results = map(
            self._merge_by_heap, ids.take(heap_rows).to_lists().to_pylist()
        )
        results = [(heap_rows, Ragged.of(pa.array(heap_results, pa.list_(pa.int32()))))]

        max_width = min(_MATRIX_BYTES, sizes.max(initial=0))
        rows = np.empty(0, np.int64)
        matrix = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            rows = np.append(rows, new_rows)
            matrix = np.vstack(
                [matrix, ids.values[ids.bounds[new_rows, None] + np.arange(width)]]
            )
            can_merge, merged_matrix = self._merge_once(matrix)
            final_ids = matrix[~can_merge]
            results.append(
                (
                    rows[~can_merge],
                    Ragged(final_ids.ravel(), width * np.arange(len(final_ids) + 1)),
                )
            )
            rows, matrix = rows[can_merge], merged_matrix
        return Ragged.gather(results).take(dict_array.indices)

    def _merge_once(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of mergeable rows, and those rows with their lowest-ranked pair merged."""
        n_rows, n_pairs = len(matrix), matrix.shape[1] - 1
        if not (n_rows and n_pairs):
            return np.zeros(n_rows, bool), np.empty((0, n_pairs), np.int32)
        pair_keys = matrix[:, :-1].astype(np.int64) * len(self.tokens) + matrix[:, 1:]
        ranks = self._ranks[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            n_rows, n_pairs
        )
        best_pos = ranks.argmin(axis=1)
        best_rank = ranks[np.arange(n_rows), best_pos]
        can_merge = best_rank != _NO_MERGE_RANK
        matrix = matrix[can_merge]
        best_pos = best_pos[can_merge]
        merged_matrix = np.where(
            np.arange(n_pairs) < best_pos[:, None], matrix[:, :-1], matrix[:, 1:]
        )
        merged_matrix[np.arange(len(best_pos)), best_pos] = self._merged[
            best_rank[can_merge]
        ]
        return can_merge, merged_matrix

    def _merge_by_heap(self, ids: list) -> list[int]:
        if self._rank_of is None:
            self._rank_of = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
        vocab_size, end = len(self.tokens), len(ids)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_pair_rank(pos: int) -> int | None:
            is_pair = pos >= 0 and ids[pos] is not None and next_pos[pos] < end
            return (
                self._rank_of.get(ids[pos] * vocab_size + ids[next_pos[pos]])
                if is_pair
                else None
            )

        heap = sorted(
            (rank, i) for i in range(end) if (rank := get_pair_rank(i)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token_id for token_id in ids if token_id is not None]


def split_pieces(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize UTF-8 strings with `SPLIT_PATTERN`.

    Return the flattened pieces and the offset of each string's first piece.
    """
    data, bounds = arrow_to_ragged_bytes(chunks)
    texts = chunks.cast(pa.large_string())
    is_word = pc.match_substring_regex(texts, r"^ ?\p{L}+$").to_numpy(
        zero_copy_only=False
    )
    matches = map(
        regex.compile(SPLIT_PATTERN).findall, np.asarray(texts.filter(~is_word))
    )
    pieces = pa.array(list(matches), pa.list_(pa.large_string()))
    word_sizes = np.diff(bounds)[is_word]
    piece_sizes = pc.binary_length(pieces.values).to_numpy()
    sizes = Ragged.gather(
        [
            (
                np.flatnonzero(is_word),
                Ragged(word_sizes, np.arange(len(word_sizes) + 1)),
            ),
            (np.flatnonzero(~is_word), Ragged(piece_sizes, pieces.offsets.to_numpy())),
        ]
    )
    return ragged_bytes_to_arrow(data, sizes_to_offsets(sizes.values)), sizes.bounds
