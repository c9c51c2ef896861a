"""Tokenization with a Hugging Face ``tokenizers`` file, using a word cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from numpy.typing import DTypeLike

from drawsight.llm.ragged import RaggedArray
from drawsight.llm.texts import SPACE

ID_TYPE = np.dtype("<u4")
# Maximum bytes of word text cached per worker. With token ids and offsets, memory use is about four times this.
CACHED_BYTES = 10 << 20
_UNCACHED_CHUNK_BYTES = 1 << 17
_TEXTS_PER_CALL = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_TEXT = "It's 12,345.6  km,\n\n\tİzmir.\u00a0 Ça va... e\u0301 \u0301x ΟΔΟΣ. 中文\u3000 it 's a.b,c \r\n end.\nOK,  "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def ids_to_binary(ids: RaggedArray) -> pa.Array:
    """Serialize rows of token ids to a binary column. Decode a value with ``numpy.frombuffer(cell, "<u4")``."""
    return RaggedArray(ids.values.astype(ID_TYPE), ids.offsets).to_binary()


class WordCache:
    """Per-worker cache of token ids by word, stored in flat arrays. When full, it evicts the newest half."""

    def __init__(self, dtype: DTypeLike):
        self._words = RaggedArray.of_bytes([])
        self._ids = RaggedArray.of_bytes([], dtype)

    def encode(
        self, words: RaggedArray, encode_misses: Callable[[RaggedArray], RaggedArray]
    ) -> RaggedArray:
        """Return the token ids of each word. ``encode_misses`` receives the deduplicated cache misses."""
        distinct, inverse = words.distinct()
        # Look up the cached words in the input rather than the reverse, so the cache needs no hash table of its own.
        positions = pc.index_in(
            self._words.to_large_binary(), distinct.to_large_binary()
        ).fill_null(len(distinct))
        cache_indices = np.full(len(distinct) + 1, -1, np.int32)
        cache_indices[positions.to_numpy()] = np.arange(
            len(self._words), dtype=np.int32
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct.take(misses)
        encoded = [
            encode_misses(chunk)
            for _, chunk in new_words.portions(_UNCACHED_CHUNK_BYTES)
        ]
        self._words, self._ids = RaggedArray.of_parts(
            [self._words, new_words]
        ), RaggedArray.of_parts([self._ids, *encoded])
        ids = self._ids.take(cache_indices[:-1]).take(inverse)
        if len(self._words.values) > CACHED_BYTES:
            retained = np.flatnonzero(self._words.offsets[1:] <= CACHED_BYTES // 2)
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
        return ids


class Tokenizer:
    """Encodes texts as the library does with ``add_special_tokens=False``, and appends ``end_id`` to each.

    Most tokenizers never merge across the start of whitespace, or between a letter and a comma or period. Texts are
    split at those boundaries so that each distinct word is encoded once. If a probe text shows that splitting
    changes the token ids, the tokenizer falls back to encoding whole texts.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id

    @cached_property
    def dtype(self) -> np.dtype:
        """The smallest unsigned type, 16- or 32-bit, that fits every token id."""
        return (
            np.dtype("<u2")
            if max(self.end_id, *self._library.get_vocab().values()) < 1 << 16
            else ID_TYPE
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each UTF-8 text."""
        ids = (
            self._encode_by_words(texts)
            if self._splits_at_words
            else self._encode_whole(texts)
        )
        return ids.ended_with(self.end_id)

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        hf_tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return hf_tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self.dtype)

    @cached_property
    def _splits_at_words(self) -> bool:
        added_tokens = "".join(
            f"a {token.content} "
            for token in self._library.get_added_tokens_decoder().values()
        )
        probe = RaggedArray.of_bytes([(added_tokens + _PROBE_TEXT).encode()])
        return np.array_equal(
            self._encode_by_words(probe).values, self._encode_whole(probe).values
        )

    def _encode_by_words(self, texts: RaggedArray) -> RaggedArray:
        words, bounds = texts.split(_word_start_mask(texts.values))
        return self._cache.encode(words, self._encode_whole).join(bounds)

    def _encode_whole(self, texts: RaggedArray) -> RaggedArray:
        ids = [
            encoding.ids
            for batch in batched(map(bytes.decode, texts.to_bytes()), _TEXTS_PER_CALL)
            for encoding in self._library.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), self.dtype), lengths
        )


def _word_start_mask(text: np.ndarray) -> np.ndarray:
    prev_byte = np.roll(text, 1)
    second_prev_byte = np.roll(text, 2)
    after_non_space = prev_byte > SPACE
    for byte in _UNICODE_SPACE_BYTES:
        after_non_space &= second_prev_byte != byte
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_space = (text == SPACE) | (text == ord("\n"))
    is_punctuation = (text == ord(".")) | (text == ord(","))
    return (after_non_space & is_space) | (after_letter & is_punctuation)
