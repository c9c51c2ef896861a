"""Exact substring deduplication (Lee et al., 2022), using suffix sorting with bucket-pointer refinement.

A window is the first ``length`` bytes of a suffix. The job finds the unique windows and removes the bytes covered by
all other windows. Tracking unique windows avoids joining results back to every copy of a repeated passage.

1. Assign every window to a q-gram bucket. Counting the runs of windows per bucket, without shuffling any text,
   resolves each run that is the only one in its bucket. This covers most of a corpus.
2. Shuffle the remaining runs by bucket as text segments, and refine them until windows share a pointer if and only if
   they are equal. Hashes are used only for partitioning; equality is determined from the bytes.
3. Split skewed buckets so that no task receives one whole. Their segments are deduplicated before the shuffle, then
   rebucketed by progressively longer q-grams until no bucket is skewed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawsight.functions.arrays import evaluate_once
from drawsight.llm.ragged import RaggedArray, run_start_mask
from drawsight.llm.sampling import collect_most_frequent
from drawsight.llm.suffix_buckets import (
    compute_bucket_runs,
    extract_slices,
    find_unique_windows,
)
from drawsight.llm.texts import CHUNK_BYTES, select_texts_with_id, portions, text_bytes
from drawsight.workspace import CachedBroadcast, materialize_as_parquet

MIN_LENGTH = 200
SKEW_THRESHOLD_RUNS = 1024
MAX_CROWDED_BUCKETS = 4_000_000

# The key includes a hash of the text to distinguish rows that incorrectly share an id.
_DOCUMENT_KEY = ["doc_id", "variant"]
_POSITION_SCHEMA = "doc_id bigint, variant int, start bigint"
_SEGMENT_SCHEMA = f"{_POSITION_SCHEMA}, bucket bigint, copied boolean, text binary"
_SEGMENTS_PER_BLOCK = 256
_UNBOUNDED_END = 1 << 31


def remove_repeated_spans(
    documents: DataFrame,
    length: int = MIN_LENGTH,
    whole_characters: bool = False,
    crowd: int = SKEW_THRESHOLD_RUNS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``spans`` of removed bytes, and remaining bytes (``kept``).

    A byte is removed if it lies in a ``length``-byte substring that also occurs elsewhere, in the same or another
    document, overlapping or not. All occurrences are removed. With ``whole_characters``, spans expand to character
    boundaries. A bucket with more than ``crowd`` runs is treated as skewed, which affects the plan but not the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows count as repeats like
    any other text. Rows with a null id are dropped.
    """
    return _strip_repeats_from_texts(documents, length, whole_characters, crowd).drop(
        "variant"
    )


def deduplicate_substrings(documents: DataFrame, length: int = MIN_LENGTH) -> DataFrame:
    """Remove repeated substrings from ``text`` at character boundaries and update ``n_chars`` to match.

    Documents reduced to only whitespace are dropped, as are rows with a null id. All other values are unchanged.
    """
    other_columns = [name for name in documents.columns if name != "text"]
    originals = documents.select(
        F.col("doc_id").cast("bigint"),
        F.hash(text_bytes()).alias("variant"),
        F.col("text").isNotNull().alias("has_text"),
        F.struct(*(documents[_quote_identifier(name)] for name in other_columns)).alias(
            "row"
        ),
    )
    remaining_text = F.col("kept").cast("string")
    is_modified = F.size("spans") > 0
    results = _strip_repeats_from_texts(
        documents, length, True, SKEW_THRESHOLD_RUNS, originals
    ).filter(~is_modified | remaining_text.rlike(r"\S"))
    output_columns = {name: F.col("row")[name] for name in other_columns} | {
        "text": F.when(F.col("has_text"), remaining_text)
    }
    if "n_chars" in output_columns:
        new_n_chars = F.length(remaining_text).cast(
            documents.schema["n_chars"].dataType
        )
        output_columns["n_chars"] = F.when(is_modified, new_n_chars).otherwise(
            output_columns["n_chars"]
        )
    return results.select(
        *(output_columns[name].alias(name) for name in documents.columns)
    )


@dataclass(frozen=True)
class _WindowBucketer:
    """Buckets windows of ``length`` bytes by q-grams of ``length - slack`` bytes."""

    length: int
    slack: int

    def census(self, texts: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``gaps`` between runs in singleton buckets, and the skewed buckets."""

        def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, chunk in portions(batches):
                runs = compute_bucket_runs(chunk, self.length, self.length - self.slack)
                run_columns = {
                    "run": _run(runs.start, runs.windows),
                    "bucket": runs.bucket,
                    "periodic": runs.periodic,
                }
                yield pa.record_batch(
                    {name: batch[name].take(runs.row) for name in _DOCUMENT_KEY}
                    | run_columns
                )

        runs = texts.mapInArrow(
            emit_runs,
            "doc_id bigint, variant int, run bigint, bucket bigint, periodic boolean",
        )
        max_aggs = (
            F.max(name).alias(name) for name in runs.columns if name != "bucket"
        )
        buckets = runs.groupBy("bucket").agg(F.count("*").alias("count"), *max_aggs)
        is_singleton = (F.col("count") == 1) & ~F.col("periodic")
        is_skewed = F.col("count") > crowd
        # Materialize both results in one table so the corpus is scanned only once for them.
        keys = [
            *(F.when(is_singleton, F.col(name)).alias(name) for name in _DOCUMENT_KEY),
            F.when(is_skewed, F.col("bucket")),
        ]
        grouped = buckets.filter(is_singleton | is_skewed).groupBy(
            *keys[:-1], keys[-1].alias("bucket")
        )
        summary = materialize_as_parquet(
            grouped.agg(
                _find_gaps(F.collect_list("run")).alias("gaps"),
                F.max("count").alias("count"),
            ),
            "census",
        )
        document_gaps = summary.filter(F.col("bucket").isNull()).select(
            *_DOCUMENT_KEY, "gaps"
        )
        return document_gaps, summary.filter(F.col("bucket").isNotNull())

    def segments(
        self,
        rows: DataFrame,
        skewed_buckets: CachedBroadcast | None = None,
        of_crowded: bool = False,
    ) -> DataFrame:
        """Extract the text of each run in the rows' ``gaps``, for skewed buckets if ``of_crowded``, else the rest."""

        def extract_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in portions(batches):
                gap_rows, starts, ends = _gap_window_ranges(
                    batch["gaps"], texts, self.length
                )
                gap_texts = extract_slices(
                    texts, gap_rows, starts, ends - starts + self.length - 1
                )
                runs = compute_bucket_runs(
                    gap_texts, self.length, self.length - self.slack
                )
                selected = np.flatnonzero(
                    _is_skewed_bucket(runs.bucket, skewed_buckets) == of_crowded
                )
                gap_indices, run_starts, source_rows = (
                    runs.row[selected],
                    runs.start[selected],
                    gap_rows[runs.row[selected]],
                )
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(source_rows)
                            for name in _DOCUMENT_KEY
                        },
                        "start": batch["start"].to_numpy()[source_rows]
                        + starts[gap_indices]
                        + run_starts,
                        "bucket": runs.bucket[selected],
                        "copied": batch["copied"].take(source_rows),
                        "text": extract_slices(
                            gap_texts,
                            gap_indices,
                            run_starts,
                            runs.windows[selected] + self.length - 1,
                        ).to_binary(),
                    }
                )

        defaults = {
            "start": F.lit(0).cast("bigint"),
            "copied": F.lit(False),
            "gaps": _full_range_gap(),
        }
        with_defaults = rows.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in rows.columns
            }
        )
        return with_defaults.mapInArrow(extract_segments, _SEGMENT_SCHEMA)

    def thinned(self, segments: DataFrame, crowd: int) -> Iterator[DataFrame]:
        """Deduplicate the segments of skewed buckets and recursively rebucket their windows to remove the skew."""
        is_duplicate = (F.count("*") > 1) | F.max("copied")
        # A duplicated segment has no unique window, so its position is never used.
        position_aggs = (F.max(name).alias(name) for name in (*_DOCUMENT_KEY, "start"))
        distinct = materialize_as_parquet(
            segments.groupBy("bucket", "text").agg(
                is_duplicate.alias("copied"), *position_aggs
            ),
            "segments",
        )
        if not self.slack:
            yield distinct
            return
        finer_bucketer = replace(self, slack=self.slack // 6)
        bucket_counts = finer_bucketer.segments(distinct).groupBy("bucket").count()
        skewed_buckets = _broadcast_skewed_buckets(
            materialize_as_parquet(
                bucket_counts.filter(F.col("count") > crowd), "crowded-buckets"
            )
        )
        yield finer_bucketer.segments(distinct, skewed_buckets)
        if skewed_buckets:
            yield from finer_bucketer.thinned(
                finer_bucketer.segments(distinct, skewed_buckets, of_crowded=True),
                crowd,
            )


def _strip_repeats_from_texts(
    documents: DataFrame,
    length: int,
    whole_characters: bool,
    crowd: int,
    originals: DataFrame | None = None,
) -> DataFrame:
    if length < 1 or crowd < 1:
        raise ValueError("length and crowd must be positive.")
    texts = select_texts_with_id(documents).withColumn("variant", F.hash("text"))
    bucketer = _WindowBucketer(length, slack=2 * length // 3)
    document_gaps, skewed_counts = bucketer.census(texts, crowd)
    skewed_buckets = _broadcast_skewed_buckets(skewed_counts)

    # Both joins reuse the same shuffle of the texts.
    candidates = texts.join(document_gaps, _DOCUMENT_KEY, "left").withColumn(
        "gaps", F.coalesce("gaps", _full_range_gap())
    )
    candidates = candidates.filter(
        F.shiftright(F.col("gaps")[0], 32) + length <= F.octet_length("text")
    )
    segment_dfs = [bucketer.segments(candidates, skewed_buckets)]
    if skewed_buckets:
        segment_dfs += bucketer.thinned(
            bucketer.segments(texts, skewed_buckets, of_crowded=True), crowd
        )
    refined_runs = _find_unique_runs(reduce(DataFrame.unionByName, segment_dfs), length)
    unique_runs = refined_runs.unionByName(
        document_gaps.select(
            *_DOCUMENT_KEY, F.explode(_find_gaps(F.col("gaps"))).alias("run")
        )
    )
    repeated_ranges = unique_runs.groupBy(*_DOCUMENT_KEY).agg(
        _find_gaps(F.collect_list("run")).alias("gaps")
    )

    @F.arrow_udf("spans array<struct<start: bigint, length: bigint>>, kept binary")
    def remove_spans(text: pa.Array, gaps: pa.Array) -> pa.Array:
        chunks = RaggedArray.of_binary(text).portions(CHUNK_BYTES)
        return pa.concat_arrays(
            [
                _remove_covered_bytes(chunk, gaps[rows], length, whole_characters)
                for rows, chunk in chunks
            ]
        )

    joined = texts.join(repeated_ranges, _DOCUMENT_KEY, "left")
    if originals is not None:
        joined = joined.dropDuplicates(_DOCUMENT_KEY).join(
            originals, _DOCUMENT_KEY, "left"
        )
    # Marked nondeterministic only so that a downstream filter on the result does not evaluate the UDF twice.
    result = remove_spans.asNondeterministic()(
        "text", F.coalesce("gaps", _full_range_gap())
    )
    joined = joined.withColumns(
        {"n_bytes": F.octet_length("text").cast("bigint"), "result": result}
    )
    return joined.select("*", "result.*").drop("text", "gaps", "result")


def _find_unique_runs(segments: DataFrame, length: int) -> DataFrame:
    def refine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_bucket(batches):
            distinct, inverse = RaggedArray.of_binary(block["text"]).distinct()
            _, rows, counts = np.unique(inverse, return_index=True, return_counts=True)
            is_unique = (counts == 1) & ~block["copied"].to_numpy(zero_copy_only=False)[
                rows
            ]
            buckets = block["bucket"].to_numpy()[rows]
            candidates = np.flatnonzero(np.isin(buckets, buckets[is_unique]))
            texts = distinct.take(candidates)
            rows = rows[candidates]
            is_unique = is_unique[candidates]

            positions = find_unique_windows(texts, length)
            segment_indices = np.searchsorted(texts.offsets, positions, "right") - 1
            positions = positions[is_unique[segment_indices]]
            segment_indices = segment_indices[is_unique[segment_indices]]
            run_offsets = np.flatnonzero(
                run_start_mask(positions - np.arange(len(positions)))
                | run_start_mask(segment_indices)
            )
            source_rows = rows[segment_indices[run_offsets]]
            starts = (
                block["start"].to_numpy()[source_rows]
                + positions[run_offsets]
                - texts.offsets[segment_indices[run_offsets]]
            )
            runs = _run(starts, np.diff(run_offsets, append=len(positions)))
            yield pa.record_batch(
                {name: block[name].take(source_rows) for name in _DOCUMENT_KEY}
                | {"run": runs}
            )

    by_bucket = segments.repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(
        refine_partition, "doc_id bigint, variant int, run bigint"
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into small batches without splitting any bucket."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        bucket_starts = np.flatnonzero(run_start_mask(rows["bucket"].to_numpy()))
        boundaries = bucket_starts[run_start_mask(bucket_starts // _SEGMENTS_PER_BLOCK)]
        yield from (rows[start:end] for start, end in zip(boundaries, boundaries[1:]))
        remainder = rows[boundaries[-1] :]
    if remainder is not None:
        yield remainder


def _broadcast_skewed_buckets(
    bucket_counts: DataFrame,
) -> CachedBroadcast[np.ndarray] | None:
    """Broadcast the most skewed buckets. Buckets beyond the limit are still refined, but are not split."""
    top_buckets = collect_most_frequent(
        bucket_counts.select("bucket", "count"), "bucket", MAX_CROWDED_BUCKETS
    )
    buckets = np.sort(top_buckets["bucket"].to_numpy())
    return (
        CachedBroadcast(bucket_counts.sparkSession, buckets) if len(buckets) else None
    )


def _is_skewed_bucket(
    buckets: np.ndarray, skewed_buckets: CachedBroadcast[np.ndarray] | None
) -> np.ndarray:
    if skewed_buckets is None:
        return np.zeros(len(buckets), bool)
    return (
        skewed_buckets.value.take(
            np.searchsorted(skewed_buckets.value, buckets), mode="clip"
        )
        == buckets
    )


def _run(starts: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Pack each range of window starts into a sortable integer: start in the high 32 bits, end in the low 32."""
    return starts << 32 | starts + window_counts


def _find_gaps(runs: Column) -> Column:
    """Return the sorted ranges not covered by the disjoint ``runs``. The last range is unbounded."""

    def gaps_between(sorted_runs: Column) -> Column:
        def gap_before(run: Column, index: Column) -> Column:
            previous = F.coalesce(F.get(sorted_runs, index - 1), F.lit(0))
            return F.shiftleft(previous, 32).bitwiseOR(F.shiftrightunsigned(run, 32))

        gaps = F.transform(
            F.array_append(sorted_runs, F.shiftleft(F.lit(_UNBOUNDED_END), 32)),
            gap_before,
        )
        return F.filter(
            gaps,
            lambda gap: F.shiftrightunsigned(gap, 32) < gap.bitwiseAND((1 << 32) - 1),
        )

    return evaluate_once(F.sort_array(runs), gaps_between)


def _full_range_gap() -> Column:
    return F.array(F.lit(_UNBOUNDED_END))


def _gap_window_ranges(
    gaps: pa.Array, texts: RaggedArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each gap, clipped to the valid window starts of its text."""
    gaps = RaggedArray.of_lists(gaps)
    row_indices = gaps.owners
    starts = gaps.values >> 32
    ends = np.minimum(
        gaps.values & (1 << 32) - 1, texts.lengths[row_indices] - length + 1
    )
    return row_indices[starts < ends], starts[starts < ends], ends[starts < ends]


def _remove_covered_bytes(
    texts: RaggedArray, repeated_ranges: pa.Array, length: int, whole_characters: bool
) -> pa.Array:
    """Return, for each text, the maximal spans covered by its repeated windows and the remaining bytes."""
    row_indices, starts, ends = _gap_window_ranges(repeated_ranges, texts, length)
    starts = texts.offsets[row_indices] + starts
    ends = texts.offsets[row_indices] + ends + length - 1
    padded = np.append(texts.values, np.uint8(0))
    for _ in range(3 if whole_characters else 0):
        starts = starts - (padded[starts] & 0xC0 == 0x80)
        ends = ends + (padded[ends] & 0xC0 == 0x80)
    is_span_start = run_start_mask(row_indices) | (starts > np.roll(ends, 1))
    row_indices = row_indices[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    boundaries = np.column_stack([starts, ends]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(texts.values)),
    )
    span_lengths = RaggedArray.of_lengths(
        ends - starts, np.bincount(row_indices, minlength=len(texts))
    )
    remaining_bytes = RaggedArray.of_lengths(
        texts.values[keep_mask],
        texts.lengths - span_lengths.sums(span_lengths.values, np.int64),
    )
    span_structs = pa.StructArray.from_arrays(
        [starts - texts.offsets[row_indices], span_lengths.values], ["start", "length"]
    )
    spans = pa.ListArray.from_arrays(
        pa.array(span_lengths.offsets, pa.int32()), span_structs
    )
    return pa.StructArray.from_arrays(
        [spans, remaining_bytes.to_binary()], ["spans", "kept"]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
