"""Repeated passage detection matches a brute-force count of every window."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drawsight.llm import queries, repeats, suffix_buckets
from drawsight.llm.ragged import RaggedArray
from tests.helpers import collect_records, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)

SHORT_TEXTS = st.lists(
    st.text("ab", max_size=60).map(str.encode), min_size=1, max_size=6
)
FAST_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def windows(text, length):
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def reference_remove_repeats(texts, length):
    """Yield the removed spans and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(window for text in texts for window in windows(text, length))
    for text in texts:
        removed = np.zeros(len(text), bool)
        for start, window in enumerate(windows(text, length)):
            if counts[window] > 1:
                removed[start : start + length] = True
        spans = [
            (run.start(), len(run[0]))
            for run in re.finditer(b"\x01+", removed.tobytes())
        ]
        yield spans, np.frombuffer(text, np.uint8)[~removed].tobytes()


def collect_spans_and_kept_bytes(df):
    rows = (row for _, row in sorted(collect_by_id(df).items()))
    return [
        ([(span["start"], span["length"]) for span in row["spans"]], row["kept"])
        for row in rows
    ]


@FAST_SETTINGS
@given(SHORT_TEXTS, st.integers(1, 24))
def test_find_unique_windows_matches_brute_force(texts, length):
    rows = RaggedArray.of_bytes(texts)
    indexed_windows = [
        pair
        for base, text in zip(rows.offsets, texts)
        for pair in enumerate(windows(text, length), base)
    ]
    counts = Counter(window for _, window in indexed_windows)
    assert suffix_buckets.find_unique_windows(rows, length).tolist() == [
        offset for offset, window in indexed_windows if counts[window] == 1
    ]


@FAST_SETTINGS
@given(SHORT_TEXTS, st.integers(1, 12), st.integers(0, 12))
def test_each_window_is_in_one_run_and_equal_windows_share_a_bucket(
    texts, gram_length, extra_length
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_buckets, "_BLOCK_WINDOWS", 16)
        runs = suffix_buckets.compute_bucket_runs(
            RaggedArray.of_bytes(texts), gram_length + extra_length, gram_length
        )
    bucket_by_window, seen = {}, []
    for bucket, row, start, count, periodic in zip(
        runs.bucket, runs.row, runs.start, runs.windows, runs.periodic
    ):
        run_windows = windows(texts[row], gram_length + extra_length)[
            start : start + count
        ]
        assert len(run_windows) == count and (
            periodic or len(set(run_windows)) == count
        )
        assert all(
            bucket_by_window.setdefault(window, bucket) == bucket
            for window in run_windows
        )
        seen += run_windows
    assert seen == [
        window for text in texts for window in windows(text, gram_length + extra_length)
    ]


@pytest.mark.parametrize("crowd", [repeats.SKEW_THRESHOLD_RUNS, 3])
def test_injected_repeats_are_removed_at_exact_byte_offsets(spark, crowd):
    passage = generate_text("shared", 90)
    ascii_text = generate_text("plain", 400, ("ka", "lo", "mi", "nu", "pe", "sar"))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 40)
            + passage[seed % 5 :]
            + generate_text(-seed - 0.5, seed % 30)
            for seed in range(40)
        ),
        *(
            f"{marker}{ascii_text[start : start + size]}{marker}"
            for start, size in [(0, 199), (300, 200), (600, 201)]
            for marker in "12"
        ),
        ascii_text[1000:1200] + ascii_text[1300:1500],
        ascii_text[1300:1500] + "#" + ascii_text[1000:1200],
        "z" * 200,
        "y" * 201,
        generate_text("twice", 50) * 2,
        generate_text("long", 12_000) + passage,
        *[generate_text("copy", 70)] * 5,
    ]
    source_df = documents(spark, texts, clashing=["variant", "start", "gaps", "kept"])
    assert collect_spans_and_kept_bytes(
        repeats.remove_repeated_spans(source_df, crowd=crowd)
    ) == list(reference_remove_repeats(texts, 200))


def test_capping_skewed_bucket_list_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_CROWDED_BUCKETS", 2)
    texts = ["".join(random.Random(seed).choices("ab", k=seed)) for seed in range(120)]
    assert collect_spans_and_kept_bytes(
        repeats.remove_repeated_spans(documents(spark, texts), length=16, crowd=4)
    ) == list(reference_remove_repeats(texts, 16))


def test_deduplicate_substrings_preserves_schema_and_character_boundaries(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, f"left é{passage}é right", 1, "a"),
        (2, f"ĩ{passage}è", None, None),
        (3, None, None, "c"),
        *[(4, "short", 77, "d")] * 2,
        *[(5, generate_text(2, 60), 1, "e")] * 2,
        (5, "another text under that id", 1, "f"),
        (None, "no id", 1, "g"),
    ]
    cleaned_df = repeats.deduplicate_substrings(
        table(spark, rows, "doc_id int, text string, n_chars int, kept string")
    )
    assert cleaned_df.dtypes == [
        ("doc_id", "int"),
        ("text", "string"),
        ("n_chars", "int"),
        ("kept", "string"),
    ]
    assert collect_sorted_tuples(cleaned_df) == [
        (1, "left  right", 11, "a"),
        rows[2],
        rows[3],
        rows[4],
        rows[7],
    ]


def test_repeated_passages_query_matches_reference(spark, small_dir):
    rows = sorted(
        collect_records(queries.read(spark, small_dir)), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            size := len(row["text"].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, reference_remove_repeats([row["text"] for row in rows], 200)
        )
    ]
    assert (
        sorted(collect_sorted_tuples(queries.repeated_passages(spark, small_dir)))
        == expected
    )
