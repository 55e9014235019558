"""Encode texts word by word, caching each word's token ids across batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm.ragged import Ragged, ragged_bytes_to_arrow, arrow_to_ragged_bytes

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


class WordTokenCache:
    """Caches token ids per word, for tokenizers that always split at a single space before a word.

    `encode_words` receives only cache misses. The cache is cleared once its words exceed `limit`
    bytes.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], Ragged], limit: int = 8 << 20
    ) -> None:
        self._encode_words = encode_words
        self._limit = limit
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        if self._words.nbytes > self._limit:
            self._forget()
        words, word_offsets = _split_before_words(texts)
        dict_encoded = words.dictionary_encode()
        # Looking up cached words in the batch builds a much smaller hash table than the reverse.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = dict_encoded.dictionary.take(misses)
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            Ragged.stack([self._ids, self._encode_words(new_words)]),
        )
        return (
            self._ids.take(cache_indices)
            .take(dict_encoded.indices)
            .regroup(word_offsets)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = Ragged(np.empty(0, np.int32), np.zeros(1, np.int64))


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return them with the index of each text's first word.

    Each word keeps its leading space and any irregular whitespace that follows it.
    """
    data, text_offsets = arrow_to_ragged_bytes(texts)
    space_offsets = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = (
        data[space_offsets - 1] != ord(" ")
    ) & ~_MAY_START_SPACE[data[space_offsets + 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged_bytes_to_arrow(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )
