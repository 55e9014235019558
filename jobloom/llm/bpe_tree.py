"""Divide-and-conquer byte-level BPE: encode each half of a string, then join the encodings.

Two tokens are *compatible* if BPE encodes their concatenated bytes as those same two tokens. A
token sequence is the encoding of its bytes if and only if all adjacent pairs are compatible: the
first merge to cross a boundary would also apply to the two adjacent tokens in isolation. Joining
two encodings therefore only requires re-encoding a window around their boundary. If the window's
first and last tokens are unchanged, every adjacent pair in the spliced sequence comes from one of
three valid encodings, so nothing outside the window can change. Otherwise, the window doubles on
the side that changed.

Joining is associative with the empty sequence as its identity (a monoid), so any tree shape gives
the same ids. Each tree level is vectorized over the batch, and duplicate strings are encoded once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm.byte_vocabulary import ByteVocabulary, split_pieces
from jobloom.llm.ragged import (
    Ragged,
    ragged_bytes_to_arrow,
    arrow_to_ragged_bytes,
    spell,
)
from jobloom.llm.word_memo import WordTokenCache


class TreeCodec:
    """Tree-based BPE codec whose leaves hold up to `leaf_bytes` bytes or `leaf_ids` token ids."""

    def __init__(
        self, vocabulary: ByteVocabulary, leaf_bytes: int = 8, leaf_ids: int = 512
    ):
        if min(leaf_bytes, leaf_ids) < 1:
            raise ValueError("leaves cannot be empty")
        self.vocabulary = vocabulary
        self.leaf_bytes = leaf_bytes
        self.leaf_ids = leaf_ids
        self._memo = WordTokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, encoding each split pattern match independently."""
        return self._memo.encode(texts)

    def encode_bytes(self, strings: pa.Array) -> Ragged:
        """Return the token ids of each byte string, without pre-tokenization."""
        dict_array = strings.dictionary_encode()
        is_leaf = pc.binary_length(dict_array.dictionary).to_numpy() <= self.leaf_bytes
        parts = [
            (
                np.flatnonzero(is_leaf),
                self.vocabulary.merge(dict_array.dictionary.filter(is_leaf)),
            )
        ]
        if not is_leaf.all():
            non_leaves = np.flatnonzero(~is_leaf)
            halves = _split_in_half(
                arrow_to_ragged_bytes(dict_array.dictionary.take(non_leaves))
            )
            half_ids = self.encode_bytes(ragged_bytes_to_arrow(*halves))
            left_rows = 2 * np.arange(len(non_leaves))
            parts.append(
                (
                    non_leaves,
                    self.join(half_ids.take(left_rows), half_ids.take(left_rows + 1)),
                )
            )
        return Ragged.gather(parts).take(dict_array.indices)

    def join(self, left: Ragged, right: Ragged) -> Ragged:
        """Combine two encodings row by row into the encoding of their concatenated bytes."""
        combined = Ragged.concatenate(left, right)
        row_starts = combined.bounds[:-1]
        row_stops = combined.bounds[1:]
        boundaries = row_starts + left.sizes
        has_boundary = (row_starts < boundaries) & (boundaries < row_stops)
        starts = boundaries - has_boundary
        stops = boundaries + has_boundary
        rows = np.flatnonzero(has_boundary)
        unchanged_rows = np.flatnonzero(~has_boundary)
        windows = [
            (
                unchanged_rows,
                combined.slices(boundaries[unchanged_rows], boundaries[unchanged_rows]),
            )
        ]
        while len(rows):
            start = starts[rows]
            stop = stops[rows]
            boundary = boundaries[rows]
            reencoded = self.vocabulary.merge(
                spell(combined.slices(start, stop), self.vocabulary.tokens)
            )
            first = reencoded.values[reencoded.bounds[:-1]]
            last = reencoded.values[reencoded.bounds[1:] - 1]
            left_changed = (start > row_starts[rows]) & (
                first != combined.values[start]
            )
            right_changed = (stop < row_stops[rows]) & (
                last != combined.values[stop - 1]
            )
            stable = np.flatnonzero(~(left_changed | right_changed))
            windows.append((rows[stable], reencoded.take(stable)))
            starts[rows] = np.maximum(
                row_starts[rows], start - left_changed * (boundary - start)
            )
            stops[rows] = np.minimum(
                row_stops[rows], stop + right_changed * (stop - boundary)
            )
            rows = rows[left_changed | right_changed]
        prefixes = combined.slices(row_starts, starts)
        suffixes = combined.slices(stops, row_stops)
        return Ragged.concatenate(prefixes, Ragged.gather(windows), suffixes)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each sequence of token ids to bytes. Raise `ValueError` for unknown ids."""
        widths = self.vocabulary.widths
        in_range = ids.values.min(initial=0) >= 0 and ids.values.max(initial=0) < len(
            widths
        )
        if not (in_range and (widths > 0)[ids.values].all()):
            raise ValueError("some ids are not in the vocabulary")
        return self._decode(ids)

    def _decode(self, ids: Ragged) -> pa.Array:
        is_leaf = ids.sizes <= self.leaf_ids
        leaves = np.flatnonzero(is_leaf)
        non_leaves = np.flatnonzero(~is_leaf)
        decoded = spell(ids.take(leaves), self.vocabulary.tokens)
        if not len(non_leaves):
            return decoded
        data, bounds = arrow_to_ragged_bytes(
            self._decode(_split_in_half(ids.take(non_leaves)))
        )
        joined = ragged_bytes_to_arrow(data, bounds[::2])
        return pa.concat_arrays([decoded, joined]).take(
            np.argsort(np.append(leaves, non_leaves))
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        pieces, piece_offsets = split_pieces(words)
        return self._encode_pieces(pieces).regroup(piece_offsets)

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        if not self.vocabulary.whole_pieces:
            return self.encode_bytes(pieces)
        token_ids = pc.index_in(pieces, self.vocabulary.tokens).fill_null(-1).to_numpy()
        known = np.flatnonzero(token_ids >= 0)
        unknown = np.flatnonzero(token_ids < 0)
        known_ids = Ragged(token_ids[known], np.arange(len(known) + 1))
        return Ragged.gather(
            [(known, known_ids), (unknown, self.encode_bytes(pieces.take(unknown)))]
        )


def _split_in_half(sequences: Ragged) -> Ragged:
    bounds = np.repeat(sequences.bounds, 2)[:-1]
    bounds[1::2] += sequences.sizes // 2
    return Ragged(sequences.values, bounds)
