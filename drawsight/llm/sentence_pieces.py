"""Vectorised SentencePiece BPE encoding and decoding that produces the same ids and texts as the library.

The library is used only to load the model. Each task processes all distinct words in a chunk of texts at once: every
merge round finds each word's best-ranked pair with a segmented minimum, merges it (leftmost on ties), and compacts
the arrays to the words that still have a mergeable pair.
"""

from __future__ import annotations

import heapq
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from drawsight.llm.ragged import RaggedArray, lengths_to_offsets
from drawsight.llm.texts import (
    LARGE_CHUNK_BYTES,
    CHUNK_BYTES,
    SPACE,
    map_texts,
    make_struct_array,
)
from drawsight.llm.tokenizer import WordCache
from drawsight.workspace import CachedBroadcast

# Vectorised merging takes one round per merge, which is quadratic in word length. Longer words use a priority queue.
MAX_VECTORISED_WORD_LENGTH = 256

_SPACE_MARK = "▁"
_SYMBOL_BITS = 31
_PROBE_TEXTS = (
    "",
    " ",
    "  Two  words, 12.5%\n\tﬁn Ａ é ▁x 中文 \U0001f9ea" + " " * 40,
    "plain text",
)


def encode(documents: DataFrame, model: SentencePieceBpeModel) -> DataFrame:
    """Add ``ids``: the token ids of each row's text followed by EOS. Null or empty text yields only the EOS id."""
    broadcast_model = CachedBroadcast(documents.sparkSession, model)
    ids = map_texts(
        lambda texts: broadcast_model.value.encode(texts).to_lists(),
        "array<int>",
        LARGE_CHUNK_BYTES,
    )
    return documents.withColumn("ids", ids)


def decode(df: DataFrame, model: SentencePieceBpeModel) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``. Nulls are skipped, and out-of-range ids decode as unknown."""
    broadcast_model = CachedBroadcast(df.sparkSession, model)

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        chunks = RaggedArray.of_lists(ids).portions(CHUNK_BYTES)
        return pa.concat_arrays(
            [broadcast_model.value.decode(chunk) for _, chunk in chunks]
        )

    return df.withColumn(
        "decoded",
        decode_batch(
            F.coalesce(F.array_compact("ids"), F.array()).cast("array<bigint>")
        ),
    )


def round_trip(documents: DataFrame, model: SentencePieceBpeModel) -> DataFrame:
    """Compute ``decode(encode(documents))`` in a single Python UDF."""
    broadcast_model = CachedBroadcast(documents.sparkSession, model)

    def encode_and_decode(texts: RaggedArray) -> pa.Array:
        ids = broadcast_model.value.encode(texts)
        return make_struct_array(
            ids=ids.to_lists(), decoded=broadcast_model.value.decode(ids)
        )

    result = map_texts(
        encode_and_decode, "ids array<int>, decoded string", LARGE_CHUNK_BYTES
    )
    return documents.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class SentencePieceBpeModel:
    """A BPE model with byte fallback, a dummy prefix and no other normalisation. Other models raise ``ValueError``.

    A symbol is a piece id, the sentinel ``size`` (no symbol), or ``size + 1`` plus the code point of an
    out-of-vocabulary character.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        self.size = len(all_ids)
        self.end_id = processor.eos_id()
        self._unknown_id = processor.unk_id()
        self._is_control = np.array(processor.is_control(all_ids))
        is_byte = np.array(processor.is_byte(all_ids))
        is_special = (
            self._is_control
            | is_byte
            | processor.is_unknown(all_ids)
            | processor.is_unused(all_ids)
        )
        vocab = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(~is_special).tolist()
        }

        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._characters = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._neighbours = pd.Index(
            sorted(
                {_pack_pair(ord(a), ord(b)) for p in vocab for a, b in zip(p, p[1:])}
            )
        )
        self._merges = merges = {
            _pack_pair(vocab[piece[:split]], vocab[piece[split:]]): piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs, self._merged = pd.Index(list(merges)), np.array(
            [*merges.values(), self.size]
        )
        _, ranks = np.unique(
            -np.array(processor.get_score(all_ids)), return_inverse=True
        )
        self._ranks = np.append(ranks, self.size)

        # Each piece has two surface forms: one mid-text, and one at the start, where the dummy prefix is stripped.
        initial_forms = [processor.decode([piece_id]).encode() for piece_id in all_ids]
        for byte, piece_id in enumerate(self._byte_ids):
            initial_forms[piece_id] = bytes([byte])
        inner_forms = [
            (
                initial_forms[i]
                if is_special[i]
                else pieces[i].replace(_SPACE_MARK, " ").encode()
            )
            for i in all_ids
        ]
        self._surfaces = RaggedArray.of_bytes(
            [*inner_forms, *initial_forms, "�".encode()]
        )
        self._raw_bytes = np.full(self.size, SPACE, np.uint8)
        self._raw_bytes[self._byte_ids] = np.arange(256)

        probe_ids = self.encode(
            RaggedArray.of_bytes([probe.encode() for probe in _PROBE_TEXTS]),
            WordCache(np.int32),
        )
        has_multiword_pieces = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in vocab
        )
        if has_multiword_pieces or probe_ids.to_lists().to_pylist() != [
            processor.encode(probe, add_eos=True) for probe in _PROBE_TEXTS
        ]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and identity normalisation."
            )

    def encode(self, texts: RaggedArray, cache: WordCache | None = None) -> RaggedArray:
        """Encode each UTF-8 text as token ids followed by the EOS id."""
        non_empty = texts.lengths > 0
        prefixed = RaggedArray.of_lengths(
            np.insert(texts.values, texts.offsets[:-1][non_empty], SPACE),
            texts.lengths + non_empty,
        )
        previous = np.roll(prefixed.values, 1)
        after_space = (previous == SPACE) | (previous == _SPACE_MARK.encode()[-1])
        words, text_offsets = prefixed.split((prefixed.values == SPACE) & ~after_space)
        return (
            (cache or self._cache)
            .encode(words, self._encode_words)
            .join(text_offsets)
            .ended_with(self.end_id)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to text. A byte piece that is not part of a valid UTF-8 character becomes U+FFFD."""
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < self.size), ids.values, self._unknown_id
        )
        ids = RaggedArray(valid_ids, ids.offsets).ended_with(self.end_id)
        surface_indices = ids.values.copy()
        non_control = np.flatnonzero(~self._is_control[ids.values])
        first_indices = np.unique(np.searchsorted(non_control, ids.offsets))
        surface_indices[
            non_control[first_indices[first_indices < len(non_control)]]
        ] += self.size
        raw_bytes = self._raw_bytes[ids.values]
        sanitised = (
            raw_bytes.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        surface_indices[raw_bytes != np.frombuffer(sanitised, np.uint8)] = 2 * self.size
        return (
            self._surfaces.take(surface_indices)
            .join(ids.offsets)
            .to_binary()
            .view(pa.string())
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(np.int32)

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        text = words.values.tobytes().decode().replace(" ", _SPACE_MARK)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        inverse, alphabet = pd.factorize(code_points)
        symbols = np.array(
            [
                self._characters.get(code_point, self.size + 1 + code_point)
                for code_point in alphabet.tolist()
            ]
        )[inverse]
        word_symbols = RaggedArray(
            symbols, lengths_to_offsets(words.values & 0xC0 != 0x80)[words.offsets]
        )
        # Split between characters never adjacent in a piece, as no merge joins them. This keeps words short in any script.
        segments, _ = word_symbols.split(
            self._neighbours.get_indexer(
                _pack_pair(np.roll(code_points, 1), code_points)
            )
            < 0
        )

        merged = np.empty_like(symbols)
        is_short = segments.lengths <= MAX_VECTORISED_WORD_LENGTH
        merged[np.repeat(is_short, segments.lengths)] = self._merge_together(
            segments.take(np.flatnonzero(is_short))
        )
        for index in np.flatnonzero(~is_short):
            merged[segments.offsets[index] : segments.offsets[index + 1]] = (
                self._merge_by_queue(segments[index])
            )
        keep_mask = merged != self.size
        return self._spell_out(merged[keep_mask]).join(
            lengths_to_offsets(keep_mask)[word_symbols.offsets]
        )

    def _merge_together(self, words: RaggedArray) -> np.ndarray:
        """Merge all words at once. Return each final symbol at its first character's position, sentinels elsewhere."""
        sentinel = self.size
        symbols = words.values.copy()
        lengths = words.lengths
        positions = np.arange(len(symbols))
        result = np.full(len(symbols), sentinel)
        candidates = self._joined(symbols, np.roll(symbols, -1))
        candidates[words.offsets[1:] - 1] = sentinel
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            best_pairs = np.minimum.reduceat(
                _pack_pair(self._ranks[candidates], np.arange(len(symbols))), starts
            )
            has_merge = best_pairs >> _SYMBOL_BITS != sentinel
            merge_indices = best_pairs[has_merge] & (1 << _SYMBOL_BITS) - 1
            keep_mask = np.repeat(has_merge, lengths)
            result[positions[~keep_mask]] = symbols[~keep_mask]
            symbols[merge_indices] = candidates[merge_indices]
            keep_mask[merge_indices + 1] = False

            symbols = symbols[keep_mask]
            positions = positions[keep_mask]
            candidates = candidates[keep_mask]
            lengths = lengths[has_merge] - 1
            local_indices = merge_indices - starts[has_merge]
            merge_indices = lengths_to_offsets(lengths)[:-1] + local_indices
            candidates[merge_indices] = sentinel
            changed = np.concatenate(
                [
                    merge_indices[local_indices > 0] - 1,
                    merge_indices[local_indices < lengths - 1],
                ]
            )
            candidates[changed] = self._joined(symbols[changed], symbols[changed + 1])
        return result

    def _merge_by_queue(self, word: np.ndarray) -> array:
        """Apply the same merges to one long word, using a min-heap of packed (rank, position) entries."""
        sentinel, count = self.size, len(word)
        symbols = array("q", np.append(word, sentinel).tobytes())
        prev_index = array("i", range(-1, count))
        next_index = array("i", range(1, count + 1))
        ranks = self._ranks[self._joined(word[:-1], word[1:])]
        heap = np.sort(
            _pack_pair(ranks, np.arange(count - 1))[ranks != sentinel]
        ).tolist()

        def lookup_merge(left: int) -> tuple[int, int]:
            piece = self._merges.get(
                _pack_pair(symbols[left], symbols[next_index[left]]), sentinel
            )
            return piece, _pack_pair(self._ranks.item(piece), left)

        while heap:
            entry = heapq.heappop(heap)
            left = entry & (1 << _SYMBOL_BITS) - 1
            (piece, current_entry), right = lookup_merge(left), next_index[left]
            if current_entry == entry:
                symbols[left], symbols[right] = piece, sentinel
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for piece, entry in (
                    lookup_merge(prev_index[left]),
                    lookup_merge(left),
                ):
                    if piece != sentinel:
                        heapq.heappush(heap, entry)
        return symbols[:-1]

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(_pack_pair(left, right))]

    def _spell_out(self, symbols: np.ndarray) -> RaggedArray:
        """Convert symbols to token ids, applying byte fallback to out-of-vocabulary characters."""
        is_unknown = symbols > self.size
        code_points, inverse = np.unique(
            symbols[is_unknown] - self.size - 1, return_inverse=True
        )
        utf8_bytes = RaggedArray.of_bytes(
            [chr(code_point).encode() for code_point in code_points.tolist()]
        )
        lookup_table = RaggedArray(
            np.concatenate(
                [
                    np.arange(self.size, dtype=np.int32),
                    self._byte_ids[utf8_bytes.values],
                ]
            ),
            np.concatenate([np.arange(self.size), self.size + utf8_bytes.offsets]),
        )
        indices = symbols.copy()
        indices[is_unknown] = self.size + inverse
        return lookup_table.take(indices)


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << _SYMBOL_BITS | right
