"""Encode batches of texts with a `tokenizers` file, caching token ids per word where possible."""

import os
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from jobloom.llm.arrays import split_words

# A plain word is Latin-1 letters, which are already normalized, plus optional trailing punctuation.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = f" The cat's  Hat,\n\n42\tÜBER (all)?! {_LETTERS}{_PUNCTUATION} a{' B'.join(_PUNCTUATION)}\r\n"

_MAX_CACHED_WORDS = 1_500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Produces the same ids as running the tokenizer on whole texts, without adding special tokens.

    Some tokenizers discard whitespace, lowercase the text, and encode words and punctuation
    independently. A probe text detects whether this one does. If so, token ids are cached per
    word, which is about ten times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer or WhitespaceSplit()
        self._spelling = {
            ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0] for char in _LETTERS
        }
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._is_wordwise = self._by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of token ids for each text."""
        return self._by_word(texts) if self._is_wordwise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        ids_per_text = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )
        return pa.array(
            [np.array(ids, np.uint32) for ids in ids_per_text], pa.list_(pa.uint32())
        )

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words, text_indices = split_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.string())
        is_plain = pc.match_substring_regex(
            distinct_words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.utf8_rtrim(distinct_words, _PUNCTUATION)),
            distinct_words,
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(distinct_words, _LETTERS), "")

        interleaved_indices = (
            np.arange(2 * len(distinct_words)).reshape(2, -1).T.ravel()
        )
        ids_per_part = self._recall(
            pa.concat_arrays([stems, punctuation]).take(interleaved_indices)
        )
        ids_per_word = _concat_lists(
            ids_per_part, np.arange(0, len(ids_per_part) + 1, 2)
        ).take(dict_encoded.indices)
        return _concat_lists(
            ids_per_word, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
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
            pa.concat_arrays([self._ids, self._learn(new_words)]),
        )
        return self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Plain stems need no normalization or splitting, so they skip both."""
        is_stem = pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word, use_fast_path in zip(
            np.asarray(words).tolist(), np.asarray(is_stem).tolist()
        ):
            if use_fast_path:
                pre_tokenized = (
                    word if word.isascii() else word.translate(self._spelling)
                )
                ids += [token.id for token in tokenize(pre_tokenized)]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
