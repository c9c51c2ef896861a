"""Classify document quality by ordinal regression on graded ratings, with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed text feature. A text's weights sum to a score ``s``, and ordered thresholds
convert it to ``P(grade above the k-th) = sigmoid(s - threshold k)``.

The features are binary word indicators, so a single slur counts as much in a long text as in a short one, and binned
text shape statistics. An L1 penalty keeps the weights of the many uninformative words at exactly zero.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawsight.llm.ragged import RaggedArray, run_start_mask
from drawsight.llm.sampling import hash_sort_order, uniform_sample
from drawsight.llm.texts import (
    make_translation_table,
    map_texts,
    make_struct_array,
    words,
)
from drawsight.operators.quasi_newton import lbfgs_step, dot
from drawsight.workspace import CachedBroadcast, materialize_as_parquet

TOXIC, POOR, GOOD = 0, 1, 2
FEATURE_BITS = 22
MIN_PROBABILITY = 0.5

_ALPHANUMERIC = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
# Byte classes whose relative frequency in a text is used as a shape statistic.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_SHAPE_LEVELS = 16
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class OrdinalModel:
    """Ascending ``grades``, the ``thresholds`` between them, and the nonzero ``weights`` with their ``features``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: pd.Index
    weights: np.ndarray

    def tails(self, texts: RaggedArray) -> np.ndarray:
        """Return the tail probability ``P(grade >= g)`` for each text and each grade ``g``."""
        feature_ids = features(texts)
        scores = feature_ids.sums(
            np.append(self.weights, 0)[self.features.get_indexer(feature_ids.values)]
        )
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Convert 0/1 flags to grades. Toxic is the lowest regardless of ``quality``; a null ``toxic`` counts as 0."""
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, POOR)
        .when(F.col("quality") == 1, GOOD)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit(
    documents: DataFrame,
    ratings: DataFrame,
    sample_documents: int = 20_000,
    sample_features: int = 4_000_000,
    penalty: float = 1.0,
) -> OrdinalModel | None:
    """Fit a model to ``ratings`` (``doc_id``, integer ``grade``), or return None if no document is rated.

    Training uses the full texts of a random sample, capped at ``sample_documents`` documents or once the total feature
    count reaches ``sample_features``. Null ratings are ignored, and a document with multiple ratings gets the lowest.
    """
    min_grades = (
        ratings.where(F.col("grade").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sampled_grades = uniform_sample(
        min_grades.join(documents.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        sample_documents,
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_grades), "doc_id"
    )
    hashed_features = map_texts(
        lambda texts: features(texts).to_lists(), "array<int>"
    ).alias("features")
    examples = materialize_as_parquet(
        texts.select("doc_id", "grade", hashed_features), "examples"
    )
    feature_counts = examples.groupBy("doc_id").agg(
        F.max(F.size("features")).alias("size")
    )
    preceding_total = F.sum("size").over(
        Window.orderBy(*hash_sort_order("doc_id"))
    ) - F.col("size")
    ids_within_budget = (
        feature_counts.withColumn("earlier", preceding_total)
        .where(F.col("earlier") < sample_features)
        .select("doc_id")
    )
    grouped_examples = examples.join(F.broadcast(ids_within_budget), "doc_id").groupBy(
        "doc_id", "grade"
    )
    sample = (
        grouped_examples.agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        return None
    return fit_ordinal_model(
        RaggedArray.of_lists(sample["features"].combine_chunks()),
        sample["grade"].to_numpy(),
        penalty,
    )


def score(
    documents: DataFrame, model: OrdinalModel | None, min_grade: int = GOOD
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    Both are null if ``model`` is None. Each row is scored on its text alone, and null text is treated as empty.
    """
    prediction = _predict_quality(documents, model, min_grade)
    return documents.withColumns(
        {name: prediction[name] for name in ("expected_grade", "tail_probability")}
    )


def is_selected(
    tail_probability: Column, min_probability: float = MIN_PROBABILITY
) -> Column:
    """Return whether a document meets the probability threshold. Unscored (null) documents are kept."""
    return F.coalesce(tail_probability >= min_probability, F.lit(True))


def select(
    documents: DataFrame,
    model: OrdinalModel | None,
    min_grade: int = GOOD,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Keep rows where ``P(grade >= min_grade)`` is at least ``min_probability``, or all rows if ``model`` is None."""
    return documents.where(
        is_selected(
            _predict_quality(documents, model, min_grade)["tail_probability"],
            min_probability,
        )
    )


def features(texts: RaggedArray) -> RaggedArray:
    """Return the sorted, deduplicated hashed feature ids of each text."""
    tokens, doc_offsets = words(texts, _ALPHANUMERIC)
    unique_words, inverse = tokens.distinct()
    hashes = (
        np.fromiter(
            map(zlib.crc32, unique_words.to_bytes()), np.int64, len(unique_words)
        )
        >> 32 - FEATURE_BITS
    )
    packed_keys = np.sort(
        RaggedArray(inverse, doc_offsets).owners << FEATURE_BITS | hashes[inverse]
    )
    packed_keys = packed_keys[run_start_mask(packed_keys)]

    word_counts = np.diff(doc_offsets)
    byte_counts = np.maximum(texts.lengths, 1)
    histograms = np.array(
        [np.bincount(texts[row], minlength=256) for row in range(len(texts))], np.int32
    )
    shape_stats = [
        np.log2(1 + word_counts) / 16,
        1
        - np.bincount(packed_keys >> FEATURE_BITS, minlength=len(texts))
        / np.maximum(word_counts, 1),
        tokens.join(doc_offsets).lengths / np.maximum(word_counts, 1) / 16,
        *(
            np.sqrt(histograms[:, list(byte_class)].sum(axis=1) / byte_counts)
            for byte_class in _BYTE_CLASSES
        ),
    ]
    # Thermometer-encode each statistic (one feature per level reached) so similar values share most of their weights.
    level_mask = (
        np.column_stack(shape_stats)[:, :, None]
        >= np.arange(1, _SHAPE_LEVELS + 1) / _SHAPE_LEVELS
    )
    row_indices, shape_ids = np.nonzero(level_mask.reshape(len(texts), -1))
    packed_keys = np.sort(
        np.concatenate([packed_keys, row_indices << FEATURE_BITS | shape_ids])
    )
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    feature_ids = (packed_keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
    return RaggedArray.of_lengths(
        feature_ids, np.bincount(packed_keys >> FEATURE_BITS, minlength=len(texts))
    )


def fit_ordinal_model(
    examples: RaggedArray, ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Minimise the negative log-likelihood plus ``penalty`` times the L1 norm of the weights."""
    grades, ranks, grade_counts = np.unique(
        ratings, return_inverse=True, return_counts=True
    )
    feature_counts = np.bincount(examples.values)
    # Each example contributes less than 1 to a weight's gradient, so rarer features would stay at zero anyway.
    candidates = pd.Index(np.flatnonzero(feature_counts > penalty))
    columns = candidates.get_indexer(examples.values)
    rows = RaggedArray.of_lengths(
        columns[columns >= 0], examples.sums(columns >= 0, np.int64)
    )
    # Centring and scaling the features greatly speeds up convergence. Centring only shifts the thresholds.
    num_thresholds = len(grades) - 1
    means = feature_counts[candidates] / len(ranks)
    scales = (
        np.concatenate(
            [np.full(num_thresholds, len(ranks)), 1 + len(ranks) * means * (1 - means)]
        )
        ** -0.25
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the thresholds and weights. Optimising the first threshold and the log gaps preserves their order."""
        raw_thresholds, weights = np.split(params * scales, [num_thresholds])
        return (
            np.cumsum(np.append(raw_thresholds[:1], np.exp(raw_thresholds[1:])))
            + dot(means, weights),
            weights,
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack_params(params)
        scores = rows.sums(weights[rows.values])
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low = edges[ranks] - scores
        high = edges[ranks + 1] - scores
        gap_factor = -np.expm1(low - high)
        loss = np.sum(
            np.logaddexp(0, low) + np.logaddexp(0, -high) - np.log(gap_factor)
        )
        grad_low = _sigmoid(low) + 1 / gap_factor - 1
        grad_high = -_sigmoid(-high) - 1 / gap_factor + 1
        grad_thresholds = (
            np.bincount(ranks, grad_low, num_thresholds + 2)
            + np.bincount(ranks + 1, grad_high, num_thresholds + 2)
        )[1:-1]
        grad_raw_thresholds = (
            np.cumsum(grad_thresholds[::-1])[::-1]
            * np.append(1, np.diff(thresholds))[:num_thresholds]
        )
        grad_weights = np.bincount(
            rows.values, np.repeat(-grad_low - grad_high, rows.lengths), len(weights)
        )
        return (
            loss,
            np.concatenate(
                [grad_raw_thresholds, grad_weights + means * grad_thresholds.sum()]
            )
            * scales,
        )

    grade_cdf = np.cumsum(grade_counts)[:-1] / len(ranks)
    logits = np.log(grade_cdf / (1 - grade_cdf))
    initial_params = (
        np.concatenate([logits[:1], np.log(np.diff(logits)), np.zeros(len(candidates))])
        / scales
    )
    thresholds, weights = unpack_params(
        _minimise_owlqn(
            loss_and_gradient,
            initial_params,
            penalty * scales * (np.arange(len(initial_params)) >= num_thresholds),
        )
    )
    return OrdinalModel(
        grades, thresholds, candidates[weights != 0], weights[weights != 0]
    )


def _predict_quality(
    documents: DataFrame, model: OrdinalModel | None, min_grade: int
) -> Column:
    fields = "expected_grade: double, tail_probability: double"
    if model is None:
        return F.lit(None).cast(f"struct<{fields}>")
    broadcast_model = CachedBroadcast(documents.sparkSession, model)

    def predict_batch(texts: RaggedArray) -> pa.Array:
        grades = broadcast_model.value.grades
        tail_probs = np.column_stack(
            [broadcast_model.value.tails(texts), np.zeros(len(texts))]
        )
        min_grade_probs = np.ascontiguousarray(
            tail_probs[:, np.searchsorted(grades, min_grade)]
        )
        return make_struct_array(
            expected_grade=-np.diff(tail_probs) @ grades,
            tail_probability=min_grade_probs,
        )

    return map_texts(predict_batch, fields)


def _minimise_owlqn(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimise ``loss_fn + l1_penalties @ abs(params)`` with OWL-QN (Andrew and Gao, 2007) until progress stalls."""
    objective, gradient = loss_fn(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    objectives = deque([np.inf, objective], maxlen=_LBFGS_HISTORY_SIZE)
    while objectives[0] - objectives[-1] > _TOLERANCE * _LBFGS_HISTORY_SIZE * (
        1 + objectives[-1]
    ):
        pseudo_grad = np.where(
            params != 0,
            gradient + l1_penalties * np.sign(params),
            gradient - gradient.clip(-l1_penalties, l1_penalties),
        )
        scale = (
            dot(*history[-1]) / dot(history[-1][1], history[-1][1])
            if history
            else max(1, dot(pseudo_grad, pseudo_grad)) ** -0.5
        )
        direction = lbfgs_step(pseudo_grad, history, partial(np.multiply, scale))
        direction[(params == 0) & (direction * pseudo_grad >= 0)] = 0
        orthant = np.where(params != 0, np.sign(params), -np.sign(pseudo_grad))

        for step_size in 0.5 ** np.arange(30):
            trial = params + step_size * direction
            trial[(l1_penalties > 0) & (trial * orthant < 0)] = 0
            with np.errstate(all="ignore"):
                objective, trial_gradient = loss_fn(trial)
            objective += dot(l1_penalties, np.abs(trial))
            if objective < objectives[-1] + 1e-4 * dot(pseudo_grad, trial - params):
                break
        else:
            return params
        changed_mask = trial != params
        if dot(trial - params, trial_gradient - gradient) > 0:
            history.append((trial - params, (trial_gradient - gradient) * changed_mask))
        params, gradient = trial, trial_gradient
        objectives.append(objective)
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
