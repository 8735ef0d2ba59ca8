"""Tokenization with a ``tokenizers`` file, using a per-task cache to avoid re-tokenizing repeated words."""

from __future__ import annotations

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tastemap.llm.batches import as_strings, to_list_array, lengths_to_offsets

# Memory limit for cached words and their token ids. The cache is cleared once it exceeds this size.
_CACHE_BYTES = 2**25
_WORDS_PER_CALL, _WORDS_PER_TEXT = 2**13, 2**7

_BYTES = np.arange(256)
# In UTF-8, a whitespace character starts with a byte <= 0x20 or with one of these four lead bytes.
_IS_NON_SPACE_LEAD_BYTE = (_BYTES > ord(" ")) & ~np.isin(
    _BYTES, [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the local path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class CachingEncoder:
    """Cached equivalent of ``Tokenizer.encode`` that adds no special tokens and encodes any in the input as plain text.

    A byte-level tokenizer never merges across a word's leading space, or between a letter and following punctuation,
    so texts can be split at those boundaries. For any other tokenizer, each text is treated as a single word.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self.is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and all(
                token.special
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each. Null texts have no tokens."""
        words, text_offsets = self._cut(texts)
        encoded = words.dictionary_encode()
        if self.words.nbytes + self.ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = self._entries_of(encoded.dictionary)
        ids = self.ids.take(cache_indices).take(encoded.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[text_offsets]
        ).astype(np.int64)

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words; return the words and each text's word offset, followed by the total word count."""
        offsets, data = _get_offsets_and_data(
            texts.cast(pa.large_binary()).fill_null(b"")
        )
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self.is_byte_level:
            candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
            is_word_start = (data[candidates] == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE[
                data[candidates + 1]
            ]
            is_boundary[candidates] = is_word_start | _IS_LETTER[data[candidates - 1]]
            # Never split before a text's last byte, because the lookahead byte belongs to the next text.
            is_boundary[np.maximum(offsets - 1, 0)] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _to_binary_array(boundaries, data), np.searchsorted(boundaries, offsets)

    def _entries_of(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any that are missing."""
        cache_indices = np.full(len(unique_words) + 1, -1)
        cache_indices[
            pc.index_in(self.words, unique_words).fill_null(-1).to_numpy()
        ] = np.arange(len(self.words))
        missing = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[missing] = len(self.words) + np.arange(len(missing))
        new_words = unique_words.take(missing)
        batches = [
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays([self.ids, *map(self._tokenize, batches)])
        return cache_indices[:-1]

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Words whose leading space is a token boundary are concatenated first, since fewer texts tokenize faster.
        """
        offsets, data = _get_offsets_and_data(words)
        first_byte = data[offsets[:-1]]
        second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_joined = (
            self.is_byte_level
            & (first_byte == ord(" "))
            & _IS_NON_SPACE_LEAD_BYTE[second_byte]
        )
        is_joined[::_WORDS_PER_TEXT] = False
        texts = as_strings(_to_binary_array(offsets[np.append(~is_joined, True)], data))
        ids_per_text = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), np.uint32)
        if not self.is_byte_level:
            return to_list_array(ids, list(map(len, ids_per_text)))
        return to_list_array(
            ids,
            np.diff(np.searchsorted(lengths_to_offsets(self.n_bytes[ids]), offsets)),
        )


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each token id sequence into a binary value of little-endian uint32, the layout data loaders memory-map."""
    return _to_binary_array(
        4 * lengths_to_offsets(lengths), np.ascontiguousarray(ids, dtype="<u4")
    ).cast(pa.binary())


def _get_offsets_and_data(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's zero-based offsets, including the end offset, and its data bytes."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _to_binary_array(cuts: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    )
