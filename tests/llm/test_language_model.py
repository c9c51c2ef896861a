"""Test the GRU language model against a token-by-token reference, and its unigram counts against SQL."""

import math
import zlib

import numpy as np
import pytest

from drawsight.llm import duckdb_sql, gru, language_model, queries
from drawsight.llm.ragged import RaggedArray
from tests.helpers import assert_matches_sql, collect_records
from tests.llm.corpus import documents, make_mixed_texts, generate_text, table

NETWORK = gru.GruNetwork(3, np.array([0, 1, 4, 9]))


def make_random_parameters():
    return np.random.default_rng(0).normal(0, 0.7, len(NETWORK.initial(np.ones(9), 0)))


def reference_log_likelihood(parameters, symbols):
    weights, hidden, prev_symbol, log_likelihood = (
        NETWORK._parts(parameters),
        np.zeros(3),
        gru.END_SYMBOL,
        0,
    )
    for symbol in symbols:
        hidden = hidden * (prev_symbol != gru.END_SYMBOL)
        input_proj = (
            weights["input"] @ weights["embedding"][prev_symbol]
            + weights["gate_bias"][:, 0]
        )
        hidden_proj = weights["recurrent"] @ hidden
        update_gate, reset_gate = np.split(
            1 / (1 + np.exp(-input_proj[:6] - hidden_proj[:6])), 2
        )
        hidden = update_gate * hidden + (1 - update_gate) * np.tanh(
            input_proj[6:] + reset_gate * hidden_proj[6:]
        )
        class_scores, symbol_scores = (
            np.exp(weights[head] @ hidden + weights[f"{head}_bias"][:, 0])
            for head in ("class", "symbol")
        )
        class_id = np.searchsorted(NETWORK.class_bounds, symbol, "right") - 1
        in_class_scores = symbol_scores[
            slice(*NETWORK.class_bounds[class_id : class_id + 2])
        ]
        log_likelihood = log_likelihood + math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / in_class_scores.sum()
        )
        prev_symbol = symbol
    return log_likelihood


def test_batching_and_windowing_preserve_document_log_likelihood(monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_A_TIME", 20)
    rng = np.random.default_rng(1)
    parameters = make_random_parameters()
    sequences = [
        np.append(rng.integers(1, 9, size), gru.END_SYMBOL)
        for size in [0, 200, 3, 0, *rng.integers(0, 40, 30)]
    ]
    scores = NETWORK.log_likelihoods(
        parameters, RaggedArray.of_bytes([seq.tobytes() for seq in sequences], np.int64)
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(parameters, seq) for seq in sequences], rel=1e-5
    )


def test_backpropagation_matches_finite_differences():
    parameters = make_random_parameters()
    batch = np.array([[0, 3, 8, 0, 1, 5], [0, 4, 4, 2, 7, 0]])

    def loss(perturbation):
        return (
            -sum(
                reference_log_likelihood(parameters + perturbation, seq[1:])
                for seq in batch
            )
            / 10
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(parameters))
    ]
    assert NETWORK.gradient(parameters, batch.T, np.zeros((3, 2)))[0] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_text(
    spark, small_dir, tmp_path
):
    texts = [
        *make_mixed_texts(),
        *(row["text"] for row in collect_records(queries.read(spark, small_dir))),
    ]
    documents(spark, texts, clashing=["row", "word", "score"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    folds = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1)
        for doc_id in range(len(texts))
    ]
    table(spark, folds, "doc_id long, held_out boolean").write.parquet(
        str(tmp_path / "folds.parquet")
    )
    scores_df = queries.language_model_scores(spark, str(tmp_path))
    assert_matches_sql(scores_df.drop("score"), tmp_path, duckdb_sql.UNIGRAM_SCORES)
    held_out_rows = collect_records(scores_df.filter("held_out AND n_tokens > 50"))
    assert (
        np.mean([row["base_score"] < row["score"] < 0 for row in held_out_rows]) > 0.85
    )


def test_model_learns_word_order_and_joined_counts_match_in_memory_counts(spark):
    train_df = documents(
        spark,
        [f"one two three four {generate_text(seed, 2)} " * 20 for seed in range(150)],
    )
    eval_rows = [
        (1, "one two three four " * 9),
        (2, "four two one three " * 9),
        (None, ""),
    ]
    eval_rows += [(3, generate_text(1, 2) + " new")] * 2
    models = (
        language_model.fit(
            train_df, own_words=4, listed_words=vocab_limit, pass_shares=[1]
        )
        for vocab_limit in (4, 1000)
    )
    joined_scores, in_memory_scores = (
        sorted(language_model.score(table(spark, eval_rows), model).collect())
        for model in models
    )
    assert np.array(joined_scores) == pytest.approx(np.array(in_memory_scores))
    assert [row[:3] for row in joined_scores] == [
        (1, 37, 37),
        (2, 37, 37),
        (3, 4, 3),
        (3, 4, 3),
    ]
    assert (
        joined_scores[0].base_score == pytest.approx(joined_scores[1].base_score)
        and joined_scores[0].score > joined_scores[1].score + 5
    )


def test_untrained_model_treats_all_tokens_as_out_of_vocabulary(spark):
    (row,) = language_model.score(
        documents(spark, ["a b"]), language_model.fit(documents(spark, []))
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -20 < row.score < 0
