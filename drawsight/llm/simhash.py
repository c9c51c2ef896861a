"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance if and only if some variant lies within half that distance of
both. Each fingerprint therefore emits its variants, a shuffle co-locates equal variants, and the resulting candidate
pairs are verified and linked.

At distance 4 a fingerprint has 2,081 variants. A variant's shard is the XOR fold of its bits, so flipping one bit of
the fingerprint flips one bit of the shard. All variants of a fingerprint that belong to one shard can therefore be
shuffled as a single row, the fingerprint itself, and expanded afterwards. The fold also distributes a large cluster
of near-duplicate fingerprints across many shards.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from drawsight.functions.arrays import constant_array
from drawsight.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_forest_edges,
)
from drawsight.llm.ragged import RaggedArray, run_start_mask, ranges
from drawsight.llm.texts import map_texts, words
from drawsight.operators.joins import fits_broadcast
from drawsight.workspace import materialize_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
VARIANTS_PER_SHARD = 1 << 19
_SEED = 42
_SHUFFLE_ROWS_PER_TASK = 20_000_000
_SHINGLES_PER_CHUNK = 1 << 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the signed 64-bit SimHash of ``text``: the bits set in the XXH64 of more than half of its shingles.

    A-Z are lowercased first. A text shorter than a shingle counts as one shingle, and a text with no words gives zero.
    """
    return map_texts(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)), "bigint"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    variants_per_shard: int = VARIANTS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts with no words share the fingerprint zero and are linked like any others. Duplicate rows each produce an
    output row, and rows with a null id are dropped.
    """
    with_id = documents.filter(F.col("doc_id").isNotNull())
    fingerprints = with_id.select(
        F.col("doc_id").cast("bigint"), fingerprint(shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(
        materialize_as_parquet(fingerprints, "fingerprints"),
        max_distance,
        variants_per_shard,
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    variants_per_shard: int = VARIANTS_PER_SHARD,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``, searching distinct values only."""
    distinct = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    components = connected_components(
        _hamming_ball_edges(distinct, max_distance, variants_per_shard)
    )
    labels = distinct.join(components, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "node")
    )
    # No aggregation is adjacent to this join, so AQE can split a partition skewed by a large group of duplicates.
    return fingerprints.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component, the one with the smallest id, with all its columns. Drop rows with a null id."""
    members = (
        find_near_duplicates(documents, shingle_words, max_distance)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_root = F.col("doc_id") == F.col("component_id")
    duplicates = materialize_as_parquet(
        members.filter(~is_root | (F.col("count") > 1)), "duplicates"
    )
    ids_to_drop = duplicates.filter(~is_root).select("doc_id")
    ids_to_drop = (
        F.broadcast(ids_to_drop) if fits_broadcast(ids_to_drop) else ids_to_drop
    )
    deduplicated = documents.join(
        ids_to_drop, documents["doc_id"] == ids_to_drop["doc_id"], "left_anti"
    ).dropna(subset="doc_id")
    return (
        deduplicated
        if duplicates.filter(is_root).isEmpty()
        else deduplicated.dropDuplicates(["doc_id"])
    )


def _compute_fingerprints(texts: RaggedArray, shingle_words: int) -> np.ndarray:
    tokens, text_offsets = words(texts)
    word_counts = np.diff(text_offsets)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingles = ranges(
        text_offsets[:-1], np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    )
    row_indices = shingles.owners
    buffer = tokens.values.tobytes()
    starts = tokens.offsets[shingles.values]
    ends = tokens.offsets[shingles.values + shingle_sizes[row_indices]] - 1

    bit_counts = np.zeros((len(texts), 8, 8), np.int32)
    for chunk_start in range(0, len(row_indices), _SHINGLES_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_CHUNK)
        shingle_bytes = map(
            buffer.__getitem__, map(slice, starts[chunk].tolist(), ends[chunk].tolist())
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingle_bytes, repeat(_SEED)), "<u8")
        is_row_start = run_start_mask(row_indices[chunk])
        chunk_rows = row_indices[chunk][is_row_start]
        bin_offsets = 256 * (np.cumsum(is_row_start) - 1)
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                bin_offsets + byte_values, minlength=256 * len(chunk_rows)
            ).reshape(-1, 256)
            bit_counts[chunk_rows, byte_index] += (histogram @ _BYTE_TO_BITS).astype(
                np.int32
            )
    majority = bit_counts.reshape(-1, 64) > shingles.lengths[:, None] // 2
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _hamming_ball_edges(
    distinct: DataFrame, max_distance: int, variants_per_shard: int
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``max_distance``."""
    radius = math.ceil(max_distance / 2)
    count = distinct.count()
    flip_masks = np.array(_hamming_ball_masks(64, radius), np.uint64)
    shard_bits = max(
        4, math.ceil(math.log2(1 + count * len(flip_masks) / variants_per_shard))
    )
    shard_deltas = _xor_fold(flip_masks, shard_bits)
    masks_by_delta = {
        delta: flip_masks[shard_deltas == delta]
        for delta in np.unique(shard_deltas).tolist()
    }

    def find_shard_edges(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        row_deltas = _xor_fold(fingerprints, shard_bits) ^ np.uint64(key[0].as_py())
        delta_groups = [
            (np.flatnonzero(row_deltas == delta), masks)
            for delta, masks in masks_by_delta.items()
        ]
        variants = np.concatenate(
            [(fingerprints[rows, None] ^ masks).ravel() for rows, masks in delta_groups]
        )
        source_rows = np.concatenate(
            [np.repeat(rows, len(masks)) for rows, masks in delta_groups]
        )
        left, right = _find_collision_pairs(variants, source_rows, fingerprints)
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        return pa.Table.from_batches(
            [spanning_forest_edges(nodes[left[is_match]], nodes[right[is_match]])]
        )

    chunks = (
        F.shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, shard_bits)
    )
    base_shard = reduce(lambda acc, chunk: acc.bitwiseXOR(chunk), chunks).bitwiseAND(
        (1 << shard_bits) - 1
    )
    # Each row explodes into hundreds, so the size on disk is a poor guide to the number of partitions needed.
    parallelism = distinct.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(count * len(masks_by_delta) / _SHUFFLE_ROWS_PER_TASK)
    )
    repartitioned = distinct.repartition(num_partitions, "node")
    exploded = repartitioned.select(
        "*",
        base_shard.alias("home"),
        F.explode(constant_array(masks_by_delta, "bigint")).alias("step"),
    )
    sharded = exploded.select(
        F.col("home").bitwiseXOR(F.col("step")).alias("shard"), "fingerprint", "node"
    )
    return (
        sharded.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_edges, EDGE_SCHEMA)
    )


def _find_collision_pairs(
    variants: np.ndarray, source_rows: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row sharing a variant with the sharing row nearest to that variant, and return the distinct pairs.

    Rows within the distance threshold of each other are also within it of the nearest row, so other pairs are redundant.
    """
    order = np.argsort(variants)
    is_group_start = run_start_mask(variants[order])
    collisions = order[~(is_group_start & np.roll(is_group_start, -1))]
    variants = variants[collisions]
    source_rows = source_rows[collisions]
    is_group_start = run_start_mask(variants)
    distance_keys = (
        np.bitwise_count(variants ^ fingerprints[source_rows]).astype(np.int64)
        * len(fingerprints)
        + source_rows
    )
    nearest = (
        np.minimum.reduceat(distance_keys, np.flatnonzero(is_group_start))
        % len(fingerprints)
    )[np.cumsum(is_group_start) - 1]
    pairs = np.sort((source_rows * len(fingerprints) + nearest)[source_rows != nearest])
    return np.divmod(pairs[run_start_mask(pairs)], len(fingerprints))


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    return [
        sum(1 << bit for bit in positions)
        for size in range(radius + 1)
        for positions in combinations(range(bits), size)
    ]


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    return (
        reduce(np.bitwise_xor, (values >> shift for shift in range(0, 64, bits)))
        & (1 << bits) - 1
    )
