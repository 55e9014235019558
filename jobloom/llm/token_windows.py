"""Align two tokenisations of the same texts, window by window, inside a task.

A byte offset at which both have a token end, and both go on with a token that begins with a space,
is an *anchor*. Anchors cut a text into windows of about one word, which no group can cross. How a
window aligns depends only on its two tuples of ids, so each distinct window is aligned once.

An alignment is one sequence of *codes*: each group's A tokens and then its B tokens, as four times
the id, plus `SIDE_B` for a token of B, plus `LAST` for the last token of its side in the group.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from sentencepiece import SentencePieceProcessor

from jobloom.llm.bpe_tree import TreeCodec
from jobloom.llm.byte_vocabulary import ByteVocabulary
from jobloom.llm.ragged import Ragged, sizes_to_offsets, arrow_to_ragged_bytes, spell
from jobloom.llm.word_memo import WordTokenCache

LAST, SIDE_B, ID_SHIFT = 1, 2, 2
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceTokenizer:
    """A SentencePiece model, for texts that begin with the space which it would add itself."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = enumerate(self._model.id_to_piece(list(range(len(self._model)))))
        spelled = [
            (
                bytes([int(piece[1:-1], 16)])
                if self._model.is_byte(number)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for number, piece in pieces
        ]
        self.tokens = pa.array(spelled, pa.large_binary())
        self._spans_words = any(b" " in token.lstrip(b" ") for token in spelled)
        self._memo = WordTokenCache(self._encode)

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each text. Unless a piece can span words, equal words are encoded once."""
        return self._encode(texts) if self._spans_words else self._memo.encode(texts)

    def _encode(self, texts: pa.Array) -> Ragged:
        without_space = pc.binary_replace_slice(texts, 0, 1, "")
        strings = np.asarray(without_space.cast(pa.large_string())).tolist()
        ids = self._model.encode(strings, num_threads=1) if strings else []
        return Ragged.of(pa.array(ids, pa.list_(pa.int32())))


class WindowAligner:
    """Aligns a byte-level `tokenizers` file (A) with a SentencePiece model (B)."""

    def __init__(self, definition_a: bytes, model_b: bytes) -> None:
        self._a = TreeCodec(ByteVocabulary.from_json(definition_a))
        self._b = PieceTokenizer(model_b)
        tokens = [
            each.fill_null(b"") for each in (self._a.vocabulary.tokens, self._b.tokens)
        ]
        self._widths = [np.asarray(pc.binary_length(each), np.int32) for each in tokens]
        self._spaced = [np.asarray(pc.starts_with(each, " ")) for each in tokens]

    def align(self, texts: pa.Array) -> Ragged:
        """The codes of a space plus each text; none if it is empty, or a tokenizer alters it."""
        sides = self._tokenize(texts)
        windows, first_windows = self._windows(sides)
        keys_a, keys_b = (side.to_bytes().dictionary_encode() for side in windows)
        tuples = pc.add(
            pc.multiply(keys_a.indices, len(keys_b.dictionary)), keys_b.indices
        )
        memo = tuples.dictionary_encode()
        example = np.empty(len(memo.dictionary), np.int64)
        example[memo.indices.to_numpy()] = np.arange(len(memo))
        aligned = self._align_windows([side.take(example) for side in windows])
        return aligned.take(memo.indices).regroup(first_windows)

    def _tokenize(self, texts: pa.Array) -> list[Ragged]:
        is_empty = pc.equal(pc.binary_length(texts), 0)
        spaced = pc.if_else(is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " "))
        spaced = spaced.cast(pa.large_binary())
        sides = [self._a.encode(spaced), self._b.encode(spaced)]
        # Byte-level tokens always spell their text.
        is_exact = np.asarray(pc.equal(spell(sides[1], self._b.tokens), spaced))
        return [
            Ragged(
                ids.values[np.repeat(is_exact, ids.sizes)],
                sizes_to_offsets(ids.sizes * is_exact),
            )
            for ids in sides
        ]

    def _windows(self, sides: list[Ragged]) -> tuple[list[Ragged], np.ndarray]:
        """Each side's ids by window, and the first window of each text."""
        candidates, offsets = [], []
        for ids, widths, spaced in zip(sides, self._widths, self._spaced):
            may_anchor = np.append(spaced[ids.values], True)
            may_anchor[ids.bounds] = True
            candidates.append(np.flatnonzero(may_anchor))
            offsets.append(sizes_to_offsets(widths[ids.values])[candidates[-1]])
        cuts = [
            found[is_shared]
            for found, is_shared in zip(candidates, _shared_offset_masks(*offsets))
        ]
        windows = [Ragged(ids.values, bounds) for ids, bounds in zip(sides, cuts)]
        return windows, np.searchsorted(cuts[0], sides[0].bounds)

    def _align_windows(self, sides: list[Ragged]) -> Ragged:
        ends = [
            sizes_to_offsets(widths[ids.values])[1:]
            for ids, widths in zip(sides, self._widths)
        ]
        halves = []
        for ids, is_last, side in zip(sides, _shared_offset_masks(*ends), (0, SIDE_B)):
            codes = (ids.values << ID_SHIFT | side | is_last).astype(np.uint32)
            halves.append(Ragged(codes, np.append(0, np.flatnonzero(is_last) + 1)))
        first_groups = np.searchsorted(halves[0].bounds, sides[0].bounds)
        return Ragged.concatenate(*halves).regroup(first_groups)


def pack_codes(codes: Ragged) -> pa.Array:
    """Each sequence as a zstandard frame of little-endian 32-bit integers."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(map(compress, codes.to_bytes().to_pylist()), pa.binary())


def unpack_codes(packed: pa.Array) -> Ragged:
    """The inverse of `pack_codes`."""
    decompress = zstandard.ZstdDecompressor().decompress
    data, bounds = arrow_to_ragged_bytes(
        pa.array(map(decompress, packed.to_pylist()), pa.large_binary())
    )
    return Ragged(data.view("<u4"), bounds // 4)


def _shared_offset_masks(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """For each of two ascending arrays of offsets, which of them the other holds too."""
    holders = np.zeros(max(first.max(initial=0), second.max(initial=0)) + 1, np.uint8)
    holders[first] = 1
    holders[second] += 1
    return [holders[first] == 2, holders[second] == 2]
