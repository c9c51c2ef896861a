"""Score documents with a recurrent language model trained on the corpus itself.

A token is a word with A-Z lowercased, or the end-of-document marker. All training tokens are counted in a table. The
most frequent words get dedicated network symbols. Every other word is hashed to a bucket by its prefix and ending
type, and the bucket's probability is split among its words by count, so every text has a nonzero probability.

Training reads each document once, in a few passes over disjoint subsets of the corpus. In each pass, every task trains
its own replica of the network and the replicas' parameters are averaged (McDonald et al., 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawsight.llm import gru
from drawsight.llm.ragged import RaggedArray, run_start_mask
from drawsight.llm.sampling import collect_most_frequent
from drawsight.llm.texts import LARGE_CHUNK_BYTES, select_texts_with_id, portions, words
from drawsight.operators.sums import tree_sum
from drawsight.workspace import CachedBroadcast, materialize_as_parquet

SMOOTHING = 0.5
RARE_SYMBOLS = 512
# Keep the early passes short so the replicas' hidden units align before they train independently for long.
PASS_FRACTIONS = (0.04, 0.16, 0.8)

_MAX_VOCABULARY_WORD_BYTES = 64
_COUNT_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, each with a trailing space, and their counts. The first ``own`` have dedicated symbols.

    ``symbols`` holds the symbol ids of those words, followed by the ids of the rare-word buckets. ``masses`` holds each
    symbol's smoothed count.
    """

    words: pa.Array
    counts: np.ndarray
    own: int
    symbols: np.ndarray
    masses: np.ndarray

    def places(self, tokens: RaggedArray, limit: int | None = None) -> np.ndarray:
        """Return each token's vocabulary index, or the vocabulary size if it is not found.

        If ``limit`` is given, only the first ``limit`` entries are searched.
        """
        indices = pc.index_in(tokens.to_large_binary(), self.words[:limit])
        return indices.fill_null(len(self.words)).to_numpy()

    def documents(
        self, tokens: RaggedArray, doc_offsets: np.ndarray, vocab_indices: np.ndarray
    ) -> RaggedArray:
        """Encode each document as symbol ids, followed by the end-of-document symbol."""
        symbol_indices = np.where(
            vocab_indices < self.own, vocab_indices, self.own + _hash_rare_words(tokens)
        )
        return RaggedArray(self.symbols[symbol_indices], doc_offsets).ended_with(
            gru.END_SYMBOL
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its full training ``counts`` table (``word``, ``count``) and corpus totals."""

    network: gru.GruNetwork
    parameters: np.ndarray
    lexicon: Vocabulary
    counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def fit(
    documents: DataFrame,
    hidden_size: int = 16,
    own_words: int = 1536,
    num_classes: int = 32,
    listed_words: int = 1 << 18,
    pass_shares: Sequence[float] = PASS_FRACTIONS,
    seed: int = 0,
) -> LanguageModel:
    """Count words and train on all rows with a non-null id. Empty input yields an untrained model.

    The top ``own_words`` words get dedicated symbols. Counts for the top ``listed_words`` words are broadcast and the
    rest are looked up with a join, which does not affect results. The weights depend slightly on input partitioning.
    """
    texts = select_texts_with_id(documents)
    partial_counts = texts.mapInArrow(
        _count_words, "word binary, kind int, count bigint"
    )
    counts = materialize_as_parquet(
        partial_counts.groupBy("word", "kind").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    bucket_totals = (
        counts.groupBy("kind")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .toArrow()
    )
    short_words = counts.filter(F.octet_length("word") <= _MAX_VOCABULARY_WORD_BYTES)
    top_words = collect_most_frequent(short_words, "word", max(listed_words, own_words))
    num_docs = texts.count()

    vocab = _build_vocabulary(
        top_words, bucket_totals, num_docs, min(own_words, len(top_words))
    )
    # Classes with equal total square-root frequency keep both softmaxes small (Zweig and Makarychev, 2013).
    cum_weights = np.cumulative_sum(np.sqrt(vocab.masses), include_initial=True)
    class_bounds = np.append(
        np.flatnonzero(
            run_start_mask(cum_weights[:-1] * num_classes // cum_weights[-1])
        ),
        len(vocab.masses),
    )
    network = gru.GruNetwork(hidden_size, class_bounds)
    parameters = network.initial(vocab.masses, seed)
    broadcast_vocab = CachedBroadcast(documents.sparkSession, vocab)
    doc_hash = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20))
    for low, high in pairwise(
        np.cumulative_sum(pass_shares, include_initial=True)
        / sum(pass_shares)
        * (1 << 20)
    ):
        parameters = _run_training_pass(
            texts.filter((doc_hash >= low) & (doc_hash < high)),
            broadcast_vocab,
            network,
            parameters,
        )
    num_words, num_distinct = (
        int(bucket_totals[name].to_numpy().sum()) for name in ("tokens", "words")
    )
    return LanguageModel(
        network,
        parameters,
        vocab,
        counts.drop("kind"),
        num_docs,
        num_words + num_docs,
        num_distinct + (num_docs > 0),
    )


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

    ``score`` is the model's log probability of the whole text, and ``base_score`` is the smoothed unigram baseline. A
    null or empty text contains only the end-of-document token. Duplicate rows are each scored, and rows with a null id
    are dropped.
    """
    network = model.network
    parameters = model.parameters
    num_train_docs = model.documents
    broadcast_vocab = CachedBroadcast(documents.sparkSession, model.lexicon)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = broadcast_vocab.value
        log_counts = np.append(np.log10(vocab.counts + SMOOTHING), 0)
        log_masses = np.log10(vocab.masses)
        for rows, texts in portions(batches, _COUNT_CHUNK_BYTES):
            tokens, doc_offsets = words(texts)
            vocab_indices = RaggedArray(vocab.places(tokens), doc_offsets)
            symbols = vocab.documents(tokens, doc_offsets, vocab_indices.values)
            oov_positions = np.flatnonzero(vocab_indices.values == len(vocab.words))
            log_likelihoods = network.log_likelihoods(parameters, symbols) / math.log(
                10
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": symbols.lengths,
                    "log_counts": vocab_indices.sums(log_counts[vocab_indices.values])
                    + math.log10(num_train_docs + SMOOTHING),
                    "context": log_likelihoods
                    - symbols.sums(log_masses[symbols.values]),
                    "unlisted": pa.ListArray.from_arrays(
                        pa.array(
                            np.searchsorted(oov_positions, doc_offsets), pa.int32()
                        ),
                        tokens.take(oov_positions).to_binary(),
                    ),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, log_counts double, context double, unlisted array<binary>"
    with_row_id = (
        select_texts_with_id(documents)
        .mapInArrow(score_batches, schema)
        .withColumn("row", F.monotonically_increasing_id())
    )
    partial_scores = materialize_as_parquet(with_row_id, "document-scores")
    # Both sides are materialized, so AQE can split a partition skewed by a word that is frequent only in this input.
    oov_matches = partial_scores.select(
        "row", F.explode("unlisted").alias("word")
    ).join(model.counts, "word")
    log_count = F.log10(F.col("count") + SMOOTHING)
    oov_totals = oov_matches.groupBy("row").agg(
        F.count("*").alias("known"), F.sum(log_count).alias("logs")
    )
    num_unseen = F.col("unlisted") - F.coalesce("known", F.lit(0))
    log_counts = (
        F.col("log_counts")
        + F.coalesce("logs", F.lit(0.0))
        + num_unseen * math.log10(SMOOTHING)
    )
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    with_oov_count = partial_scores.withColumn("unlisted", F.size("unlisted"))
    return with_oov_count.join(oov_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - int(not num_train_docs) - num_unseen).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("context")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in portions(batches, _COUNT_CHUNK_BYTES):
        unique_words, inverse = words(texts)[0].distinct()
        counts = np.bincount(inverse, minlength=len(unique_words))
        yield pa.record_batch(
            {
                "word": unique_words.to_binary(),
                "kind": _hash_rare_words(unique_words),
                "count": counts,
            }
        )


def _hash_rare_words(tokens: RaggedArray) -> np.ndarray:
    """Hash each word to a bucket by its first two bytes and whether it ends in a letter."""
    first_byte, second_byte = (
        tokens.values[tokens.offsets[:-1] + i].astype(np.int32) for i in (0, 1)
    )
    return 2 * ((37 * first_byte + second_byte) % (RARE_SYMBOLS // 2)) + (
        tokens.values[tokens.offsets[1:] - 2] >= ord("a")
    )


def _build_vocabulary(
    top_words: pa.Table, bucket_totals: pa.Table, num_docs: int, num_dedicated: int
) -> Vocabulary:
    """Build the vocabulary, assigning symbol ids by descending frequency after the end-of-document symbol.

    Each rare-word bucket reserves probability mass for an unseen word.
    """
    counts = top_words["count"].to_numpy()
    bucket_masses = np.full(RARE_SYMBOLS, SMOOTHING)
    bucket_masses[bucket_totals["kind"].to_numpy()] += (
        bucket_totals["tokens"].to_numpy()
        + SMOOTHING * bucket_totals["words"].to_numpy()
    )
    np.subtract.at(
        bucket_masses,
        top_words["kind"].to_numpy()[:num_dedicated],
        counts[:num_dedicated] + SMOOTHING,
    )
    masses = np.append(counts[:num_dedicated] + SMOOTHING, bucket_masses)
    order = np.argsort(-masses, kind="stable")
    vocab_words = top_words["word"].combine_chunks().cast(pa.large_binary())
    symbols = np.argsort(order).astype(np.int32) + 1
    return Vocabulary(
        vocab_words,
        counts,
        num_dedicated,
        symbols,
        np.append(num_docs + SMOOTHING, masses[order]),
    )


def _run_training_pass(
    texts: DataFrame,
    broadcast_vocab: CachedBroadcast[Vocabulary],
    network: gru.GruNetwork,
    initial_params: np.ndarray,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        trainer = gru.AdamTrainer(network, initial_params)
        vocab = broadcast_vocab.value
        for _, text_chunk in portions(batches, LARGE_CHUNK_BYTES):
            tokens, doc_offsets = words(text_chunk)
            trainer.learn(
                vocab.documents(
                    tokens, doc_offsets, vocab.places(tokens, vocab.own)
                ).values
            )
        return np.append(trainer.parameters, 1) * trainer.symbols_seen

    weighted_sums = tree_sum(
        texts.select("text"), train_partition, len(initial_params) + 1
    )
    return (
        (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)
        if weighted_sums[-1]
        else initial_params
    )
