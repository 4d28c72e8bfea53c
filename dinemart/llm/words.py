"""Split batches of texts into dictionary-encoded words, so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dinemart.llm.workers import as_strings

WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_BYTES = 32

_SPACE = ord(" ")
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class Words(NamedTuple):
    """The ``distinct`` words, plus the dictionary index and parent text index of each occurrence, in text order."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    dict_encoded = words.filter(is_nonempty).dictionary_encode()
    return Words(
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


class CachingEncoder:
    """A word-by-word text encoder that caches the token ids of at most ``capacity`` short words.

    Texts are split only before a space that follows a visible character. This is exact for any tokenizer
    whose tokens never cross such a boundary. In scripts without spaces a word is then a whole paragraph,
    so words longer than ``MAX_CACHED_WORD_BYTES`` are not cached.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[list[int]]],
        capacity: int = WORD_CACHE_SIZE,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = _split_before_spaces(texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:]
        new_ids = pa.array(self._encode_words(as_strings(new_words)), self._ids.type)
        ids_per_word = pa.concat_arrays([self._ids, new_ids]).take(
            dict_encoded.indices[num_cached:]
        )
        self._remember(new_words, new_ids)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    def _remember(self, new_words: pa.Array, new_ids: pa.ListArray) -> None:
        is_short = pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_BYTES)
        words = pa.concat_arrays([self._words, new_words.filter(is_short)])
        ids = pa.concat_arrays([self._ids, new_ids.filter(is_short)])
        # Common words appear first, so a full cache evicts its newest entries, leaving room for a change of topic.
        num_retained = (
            len(ids) if len(ids) <= self._capacity else self._capacity * 3 // 4
        )
        self._words, self._ids = words[:num_retained], ids[:num_retained]


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading whitespace, and the offsets that delimit each text's words."""
    _, offsets, data_buffer = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    spaces = np.flatnonzero((data[1:] == _SPACE) & (data[:-1] > _SPACE)) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~np.isin(
        data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), data_buffer],
    )
    return words, np.searchsorted(boundaries, offsets)
