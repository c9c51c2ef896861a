"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed, left to right, into the longest phrases that occur in a language's sample. The number
of phrases per byte, times the cost of encoding an offset into that sample, estimates the text's cross entropy under
that language. The language with the lowest cross entropy is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawsight.llm.ragged import RaggedArray, lengths_to_offsets, ranges
from drawsight.llm.sampling import hash_sort_order, luck
from drawsight.llm.texts import (
    make_translation_table,
    map_texts,
    make_struct_array,
    words,
)
from drawsight.operators.joins import materialize_lookup
from drawsight.workspace import CachedBroadcast

UNDETERMINED = "und"
MIN_SCORE = 0.5

_PASSAGE_BYTES = 256
# Texts are parsed in full, as vectorized chunks (lanes) of this length. Phrases never cross a chunk boundary.
_LANE_BYTES = 512
# Bytes within a text are highly correlated, so the score caps the effective text length at this many bytes.
_PRIOR_BYTES = 16
_LETTERS_ONLY = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)
_PAD_SYMBOL = 0


class SuffixAutomaton:
    """The suffix automaton of a sample, stored as a dense transition table in which a mismatch starts a new phrase.

    Symbol 0 is padding after the end of a text, and symbol 1 is any byte absent from the sample. A state ``s`` below
    the alphabet size means a phrase has just started with symbol ``s``; all higher states continue a phrase.
    """

    def __init__(self, sample: bytes):
        symbol_ids = {
            byte: symbol for symbol, byte in enumerate(sorted(set(sample)), 2)
        }
        self._symbols = bytes(
            0 if byte == _PAD_SYMBOL else symbol_ids.get(byte, 1) for byte in range(256)
        )
        self._width = width = len(symbol_ids) + 2
        self.phrase_cost = math.log(len(sample) + 256)

        transitions = _build_suffix_automaton(sample.translate(self._symbols))
        table = np.tile(
            np.arange(width, dtype=np.int32), (width + len(transitions) + 1, 1)
        )
        for state, outgoing in enumerate(transitions):
            for symbol, target in outgoing.items():
                table[width + state, symbol] = width + target
        table[2:width] = table[table[width, 2:]]
        table[:, 0] = len(table) - 1
        table *= width
        self._table = table.ravel()
        self._idle = (len(table) - 1) * width

    def phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of a byte matrix."""
        steps = np.frombuffer(
            chunks.tobytes().translate(self._symbols), np.uint8
        ).reshape(chunks.shape)
        states = np.full(chunks.shape[1], self._idle, np.int32)
        counts = np.zeros(chunks.shape[1], np.int16)
        for symbols in steps:
            states += symbols
            states = self._table.take(states, mode="wrap")
            counts += states < self._width**2
        return counts


class LanguageIdModel:
    """One normalised text sample per language. Only the samples are broadcast; each worker builds the automata once."""

    def __init__(self, samples: Mapping[str, bytes]):
        self.samples = dict(sorted(samples.items()))

    def entropies(self, texts: RaggedArray) -> np.ndarray:
        """Return cross entropies in nats per byte, with one row per normalised text and one column per language."""
        chunk_offsets = lengths_to_offsets(-(-texts.lengths // _LANE_BYTES))
        pad_byte = bytes([_PAD_SYMBOL])
        padded = b"".join(
            text + pad_byte * (-len(text) % _LANE_BYTES) for text in texts.to_bytes()
        )
        chunks = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T
        )
        costs = [
            np.diff(lengths_to_offsets(automaton.phrases(chunks))[chunk_offsets])
            * automaton.phrase_cost
            for automaton in self._automata
        ]
        return np.column_stack(costs) / np.maximum(texts.lengths, 1)[:, None]

    def identify(self, texts: RaggedArray) -> pa.Array:
        """Return each raw text's most likely language and its normalised likelihood. Ties are broken by language name."""
        texts = normalise_texts(texts)
        entropies = self.entropies(texts)
        # Clip at the cost of encoding raw bytes, so that languages which do no better than that score equally.
        clipped = np.minimum(entropies, math.log(256))
        excess_nats = (clipped - clipped.min(axis=1, keepdims=True)) * np.minimum(
            texts.lengths, _PRIOR_BYTES
        )[:, None]
        best_languages = pa.array(list(self.samples), pa.string()).take(
            entropies.argmin(axis=1)
        )
        return make_struct_array(
            language=best_languages, score=1 / np.exp(-excess_nats).sum(axis=1)
        )

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        return [SuffixAutomaton(sample) for sample in self.samples.values()]


def fit(
    labelled_df: DataFrame,
    sample_documents: int = 500,
    sample_bytes: int = 64 << 10,
    model_bytes: int = 512 << 10,
) -> LanguageIdModel:
    """Fit a model on the rows with a non-null ``doc_id`` and ``lang`` and at least one letter in ``text``.

    About ``sample_documents`` random documents per language are split into passages, and up to ``sample_bytes`` of
    distinct passages form that language's sample. With many languages, the samples shrink (to a minimum of one
    passage) to fit in ``model_bytes``. The automata need about 300 times that much memory on each worker.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & _has_letter()
    )
    training_df = valid_df.select("doc_id", "text", F.col("lang").cast("string"))
    doc_counts_df = materialize_lookup(
        training_df.groupBy("lang").agg(
            F.approx_count_distinct("doc_id").alias("documents")
        )
    )
    max_passages = max(
        1,
        min(sample_bytes, model_bytes // max(doc_counts_df.count(), 1))
        // _PASSAGE_BYTES,
    )
    sampled_df = training_df.join(doc_counts_df, "lang").filter(
        luck("doc_id") * F.col("documents") <= min(sample_documents, 30 * max_passages)
    )
    passages_df = sampled_df.select(
        "lang", F.explode(map_texts(_split_passages, "array<binary>")).alias("passage")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(*hash_sort_order("passage"))
    )
    selected_df = passages_df.withColumn("rank", rank).filter(
        F.col("rank") <= max_passages
    )
    samples: dict[str, bytes] = {}
    for row in sorted(selected_df.collect(), key=lambda row: row["rank"]):
        samples[row["lang"]] = samples.get(row["lang"], b"") + row["passage"]
    return LanguageIdModel(samples)


def identify(documents: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` from 0 to 1. Both depend only on the row's text.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model is empty.
    """
    if not model.samples:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    prediction = _predict_language(documents, model)
    return documents.withColumns(
        {
            "lang_pred": F.when(_has_letter(), prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), prediction["score"]).otherwise(0.0),
        }
    )


def filter_identified_languages(
    documents: DataFrame, model: LanguageIdModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that contain a letter and score at least ``min_score``. An empty model skips the score check."""
    with_letters_df = documents.filter(_has_letter())
    return (
        with_letters_df.filter(
            _predict_language(documents, model)["score"] >= min_score
        )
        if model.samples
        else with_letters_df
    )


def normalise_texts(texts: RaggedArray) -> RaggedArray:
    """Lowercase each text and replace ASCII digits, punctuation and whitespace with a single space after each word."""
    lowered = RaggedArray.of_binary(
        pc.utf8_lower(texts.to_large_binary().view(pa.large_string()))
    )
    tokens, bounds = words(lowered, _LETTERS_ONLY)
    return tokens.join(bounds)


def _predict_language(documents: DataFrame, model: LanguageIdModel) -> Column:
    broadcast_model = CachedBroadcast(
        documents.sparkSession, LanguageIdModel(model.samples)
    )
    return map_texts(
        lambda texts: broadcast_model.value.identify(texts),
        "language string, score double",
    )


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def _split_passages(texts: RaggedArray) -> pa.Array:
    texts = normalise_texts(texts)
    positions = ranges(np.zeros(len(texts), np.int64), texts.lengths).values
    passages, bounds = texts.split(positions % _PASSAGE_BYTES == 0)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), passages.to_binary())


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return each state's transitions, built with the online algorithm (Blumer et al., 1985). State 0 is the start state."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] != lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol], state = clone, suffix_links[state]
            suffix_links[target] = suffix_links[last] = clone
    return transitions
