"""Evaluate heuristic quality rules using only built-in Spark functions.

Scanning the texts is the expensive step, so it runs once and produces a results table with each document's metrics and
one failure bit per rule. Filter policies and ablation reports are then bitwise operations on that table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawsight.functions.arrays import evaluate_once
from drawsight.llm.texts import WORD_PATTERN

# Failure condition for each rule. A rule's position is its bit index in persisted results, so add new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "2 * n_non_letters > word_chars",
    "shouting": "2 * n_capitals > word_chars - n_non_letters",
    "some_repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "some_repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_lines": "n_words < 4 * n_lines",
}

# Regex character class for each character-count metric.
_CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
}
_NGRAM_WORDS = 3
_POSITION_BITS = 31


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class FilterPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``warnings``."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        num_warnings = F.bit_count(failures.bitwiseAND(rule_bitmask(self.warnings)))
        return (failures.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            num_warnings <= self.tolerated
        )


MINIMAL = FilterPolicy("minimal-1", ("few_words", "repeated_phrases"))
STANDARD = FilterPolicy(
    "standard-1",
    (
        *MINIMAL.fatal,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
    warnings=("some_repeated_phrases", "some_repeated_lines", "short_lines"),
    tolerated=2,
)
STRICT = FilterPolicy("strict-1", (*STANDARD.fatal, *STANDARD.warnings))


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, metrics and ``failures`` bitmask. Callers should persist the result.

    Rows are evaluated independently with no shuffle, so duplicate rows and rows with a null id are retained. A null or
    empty text has all-zero metrics and fails the ``few_words`` rule.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    nested_metrics = documents.select(
        "doc_id",
        evaluate_once(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _word_metrics
        ).alias("words"),
        evaluate_once(lines, _line_metrics).alias("lines"),
        *(
            F.regexp_count(text, F.lit(pattern)).alias(name)
            for name, pattern in _CHAR_COUNT_PATTERNS.items()
        ),
    )
    flat_metrics = nested_metrics.select(
        "doc_id", "words.*", "lines.*", *_CHAR_COUNT_PATTERNS
    )
    metrics = flat_metrics.select(
        "doc_id", *(F.col(name).cast("bigint") for name in flat_metrics.columns[1:])
    )
    failure_bits = (
        F.shiftleft(F.expr(condition).cast("bigint"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    return metrics.withColumn(
        "failures", reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits)
    )


def apply_policy(rule_results: DataFrame, policy: FilterPolicy = STANDARD) -> DataFrame:
    """Add the ``policy`` version and a ``kept`` flag to the rule results."""
    return rule_results.withColumns(
        {"policy": F.lit(policy.version), "kept": policy.keeps(F.col("failures"))}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: FilterPolicy = STANDARD
) -> DataFrame:
    """For each rule, count the documents that fail it and the documents and words recovered by disabling it.

    ``always_with`` is the bitmask of the other rules that every failing document also fails. The input is
    pre-aggregated to one row per distinct failure bitmask.
    """
    totals_by_mask = rule_results.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            F.struct(
                F.lit(rule).alias("rule"), F.lit(rule_bitmask([rule])).alias("bit")
            )
            for rule in RULES
        )
    )
    failures, bit = F.col("failures"), F.col("bit")
    fails_rule = failures.bitwiseAND(bit) != 0
    other_failures = failures.bitwiseAND(F.bitwise_not(bit))
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failures)
    return (
        totals_by_mask.select("*", F.inline(rules))
        .groupBy("rule", "bit")
        .agg(
            F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias(
                "failed_documents"
            ),
            F.sum(F.when(is_recovered, F.col("documents")).otherwise(0)).alias(
                "regained_documents"
            ),
            F.sum(F.when(is_recovered, F.col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            F.bit_and(F.when(fails_rule, other_failures)).alias("always_with"),
        )
    )


def _word_metrics(words: Column) -> Column:
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.concat_ws("", words)).alias("word_chars"),
        F.when(F.size(words) > _NGRAM_WORDS, _count_repeated_ngram_words(words))
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def _line_metrics(lines: Column) -> Column:
    num_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
    return F.struct(F.size(lines).alias("n_lines"), num_duplicates.alias("n_dup_lines"))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Candidates are found by sorting packed (hash, position) keys, then sorted by text to rule out hash collisions.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(_NGRAM_WORDS)]

    def pack_key(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(position)), _POSITION_BITS).bitwiseOR(
            position
        )

    def resolve_ngram(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("phrase"),
            position.alias("place"),
        )

    packed_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - _NGRAM_WORDS), pack_key
    )
    candidates = _filter_duplicates_by_key(
        packed_keys, lambda packed_key: F.shiftright(packed_key, _POSITION_BITS)
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["phrase"]
    )
    covered_positions = F.transform(
        duplicates,
        lambda ngram: F.array(
            *(ngram["place"] + offset for offset in range(_NGRAM_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. The items' natural order must sort by ``key`` first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return evaluate_once(F.sort_array(items), keep_adjacent_duplicates)
