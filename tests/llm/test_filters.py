"""Tests for quality rules, the ordinal quality classifier and language identification."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drawsight.llm import (
    duckdb_sql,
    language_id,
    quality_classifier,
    quality_rules,
    queries,
)
from drawsight.llm.ragged import RaggedArray
from drawsight.llm.sampling import held_out
from tests.helpers import (
    assert_matches_sql,
    get_physical_plan,
    collect_records,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_mixed_texts,
    generate_text,
    table,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "pe"),
    "bb": ("ak", "ol", "im", "un", "ep"),
    "cc": ("жа", "ло", "ми", "ну"),
}


def test_rules_match_sql_on_sample_corpus(spark, data_dir):
    assert_matches_sql(
        queries.quality_verdicts(spark, data_dir), data_dir, duckdb_sql.QUALITY_VERDICTS
    )


def test_rules_match_sql_on_edge_case_texts(spark, tmp_path):
    texts = [
        *make_mixed_texts(),
        "a a a a",
        "a b c x a b c",
        "a b c",
        "l\n\nl\n \n \nl\r\nl",
        "#*$%&|<> @",
        "LOUD!! " * 60,
    ]
    documents(spark, texts, clashing=["words", "failures", "kept"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(
        queries.quality_verdicts(spark, str(tmp_path)),
        tmp_path,
        duckdb_sql.QUALITY_VERDICTS,
    )


def test_rules_evaluate_every_row_without_python_udfs_or_shuffle(spark):
    rule_results_df = quality_rules.evaluate_rules(
        table(spark, [(None, "a"), (1, None), (1, None)])
    )
    assert [row["failures"] % 2 for row in collect_records(rule_results_df)] == [
        1,
        1,
        1,
    ]
    assert not any(
        operator in get_physical_plan(rule_results_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_policies_and_ablations_require_only_rule_results(spark):
    failed_rules = [
        [],
        *[["few_words"]] * 2,
        ["few_words", "shouting"],
        ["short_lines"],
        quality_rules.STANDARD.warnings,
    ]
    rule_results_df = table(
        spark,
        [(quality_rules.rule_bitmask(rules), 10) for rules in failed_rules],
        "failures long, n_words long",
    )
    policies = quality_rules.MINIMAL, quality_rules.STANDARD, quality_rules.STRICT
    assert [
        quality_rules.apply_policy(rule_results_df, policy).filter("kept").count()
        for policy in policies
    ] == [3, 2, 1]
    ablations = {
        row[0]: row[2:]
        for row in collect_sorted_tuples(
            quality_rules.compute_rule_ablations(rule_results_df)
        )
    }
    assert ablations["few_words"] == (3, 2, 20, 0) and ablations["short_lines"] == (
        2,
        1,
        10,
        0,
    )
    assert ablations["shouting"] == (1, 0, 0, quality_rules.rule_bitmask(["few_words"]))
    assert ablations["few_letters"] == (0, 0, 0, None)


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1.5, 0, 0.7, 0])
    thresholds = np.array([-1, 0.5, 2])
    feature_mask = rng.random((20_000, 5)) < 0.4
    ratings = np.array([1, 2, 4, 5])[
        np.searchsorted(thresholds, feature_mask @ weights + rng.logistic(size=20_000))
    ]
    examples = RaggedArray.of_lengths(
        np.nonzero(feature_mask)[1], feature_mask.sum(axis=1)
    )
    model = quality_classifier.fit_ordinal_model(examples, ratings, penalty=100)
    assert model.grades.tolist() == [1, 2, 4, 5] and model.features.tolist() == [
        0,
        1,
        3,
    ]
    assert model.weights == pytest.approx(weights[[0, 1, 3]], abs=0.2)
    assert model.thresholds == pytest.approx(thresholds, abs=0.2)


def test_classifier_separates_held_out_documents_by_grade(spark, large_dir):
    docs_df = queries.read(spark, large_dir)
    ratings_df = quality_classifier.grades_from_flags(
        queries.read(spark, large_dir, "labels")
    )
    selected_ids = set(
        collect_by_id(
            quality_classifier.select(
                docs_df,
                quality_classifier.fit(docs_df, ratings_df.filter(~held_out(4))),
            )
        )
    )
    held_out_rows = collect_records(ratings_df.filter(held_out(4)))
    selection_rates = [
        np.mean(
            [
                row["doc_id"] in selected_ids
                for row in held_out_rows
                if row["grade"] == grade
            ]
        )
        for grade in range(3)
    ]
    assert (
        selection_rates[quality_classifier.GOOD] >= 0.99
        and max(selection_rates[:2]) <= 0.15
    )


@pytest.mark.parametrize("grades", [[0, 2, None], [2], [None]])
def test_classifier_scores_edge_case_rows_for_any_grade_set(spark, grades):
    docs_df = documents(
        spark, make_mixed_texts(), clashing=["grade", "features", "expected_grade"]
    )
    docs_df = docs_df.unionByName(
        table(spark, [(None, "no id"), (1, "")]), allowMissingColumns=True
    )
    rating_rows = [(n if n < 30 else None, grades[n % len(grades)]) for n in range(31)]
    ratings_df = table(spark, rating_rows * 2, "doc_id int, grade int")
    model = quality_classifier.fit(
        docs_df, ratings_df, sample_documents=15, sample_features=2000
    )
    scores = collect_sorted_tuples(
        quality_classifier.score(docs_df, model).select(
            "expected_grade", "tail_probability"
        )
    )
    assert len(scores) == len(make_mixed_texts()) + 2
    if len(grades) > 1:
        assert all(
            0 < tail_prob < 1 and expected_grade == pytest.approx(2 * tail_prob)
            for expected_grade, tail_prob in scores
        )
    else:
        assert set(scores) == {(2, 1) if grades[0] else (None, None)}
        assert quality_classifier.select(docs_df, model).count() == len(scores)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_suffix_automaton_phrase_count_matches_greedy_parse(sample, text):
    phrase_count, phrase = 0, None
    for char in text:
        extends_phrase = phrase is not None and phrase + char in sample
        phrase_count = phrase_count + (not extends_phrase)
        phrase = phrase + char if extends_phrase else char
    padded_batch = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert language_id.SuffixAutomaton(sample.encode()).phrases(
        padded_batch
    ).tolist() == [phrase_count]


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir):
    ground_truth = collect_by_id(queries.read(spark, data_dir))
    predictions = collect_by_id(queries.language_predictions(spark, data_dir))
    assert predictions.keys() == ground_truth.keys() and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == ground_truth[doc_id]["lang"]
                for doc_id, row in predictions.items()
                if row["held_out"]
            ]
        )
        >= 0.97
    )


def test_language_id_learns_rare_language_and_rejects_unknown_language(spark):
    langs = ["aa"] * 200 + ["bb"] * 3 + ["cc"] * 10
    rows = [
        (n, generate_text(n, random.Random(n).randint(50, 300), SYLLABLES[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [
        (900, None, "dd"),
        (901, "123", "dd"),
        (902, "words", None),
        (None, "words", "ee"),
        rows[0],
    ]
    model = language_id.fit(table(spark, rows, "doc_id long, text string, lang string"))
    assert list(model.samples) == ["aa", "bb", "cc"]

    texts = [
        *(generate_text("new", 30, SYLLABLES[lang]).upper() for lang in SYLLABLES),
        generate_text("long", 20_000, SYLLABLES["bb"]),
    ]
    docs_df = documents(
        spark,
        [*texts, "ქართული ენა " * 9, *EDGE_CASE_TEXTS[:4], "12 !"],
        clashing=["score", "lang_pred"],
    )
    predictions = [
        (row["lang_pred"], row["score"])
        for _, row in sorted(
            collect_by_id(language_id.identify(docs_df, model)).items()
        )
    ]
    assert [lang for lang, _ in predictions[:4]] == [
        "aa",
        "bb",
        "cc",
        "bb",
    ] and predictions[5:] == [("und", 0)] * 5
    assert sorted(
        collect_by_id(language_id.filter_identified_languages(docs_df, model))
    ) == [0, 1, 2, 3]
    assert sorted(
        collect_by_id(
            language_id.filter_identified_languages(
                docs_df, language_id.LanguageIdModel({})
            )
        )
    ) == [0, 1, 2, 3, 4]
