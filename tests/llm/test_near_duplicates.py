"""SimHash and embedding edges, and their connected components, match a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from drawsight.llm import components, queries, simhash, vector_join
from drawsight.llm.ragged import RaggedArray
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_mixed_texts,
    generate_text,
    table,
)


def reference_connected_components(ids, adjacency):
    """Label components by propagating the minimum id over an adjacency matrix until convergence."""
    labels = np.array(ids)
    while not np.array_equal(
        updated := np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        ),
        labels,
    ):
        labels = updated
    return dict(zip(ids, labels.tolist()))


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints, distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(1000, 1150), 150)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (500, leaf) for leaf in range(-5, 300)
    ] * 2
    actual = dict(
        collect_sorted_tuples(
            components.connected_components(table(spark, edges, components.EDGE_SCHEMA))
        )
    )
    assert actual == {node: 1000 for node in range(1001, 1150)} | {
        node: -5 for node in [500, *range(-4, 300)]
    }


def test_fingerprints_and_components_match_reference(spark, tmp_path):
    original = generate_text(7, 1500)
    texts = [*make_mixed_texts()[:-1], "A B C D e", "a  b\nc d E", "q " * 70_000]
    texts += [f"{original} word{n} {n}" for n in range(20)]
    documents(spark, texts, clashing=["fingerprint", "node"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = [reference_simhash(text) for text in texts]
    labels = reference_connected_components(
        range(len(texts)), within_hamming_distance(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", labels[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert (
        sorted(collect_sorted_tuples(queries.simhash_components(spark, str(tmp_path))))
        == expected
    )


@pytest.mark.parametrize("distance", [3, 4])
def test_hamming_ball_clustering_matches_all_pairs(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(
        spark, enumerate(signed_fingerprints), "doc_id long, fingerprint long"
    )
    rows_by_id = collect_by_id(
        simhash.cluster_fingerprints(
            fingerprints_df, distance, variants_per_shard=20_000
        )
    )
    labels = {doc_id: row["component_id"] for doc_id, row in rows_by_id.items()}
    assert labels == reference_connected_components(
        range(len(fingerprints)), within_hamming_distance(fingerprints, distance)
    )


def test_small_fingerprint_input_uses_one_partition_per_core(spark):
    distinct_df = spark.range(100).selectExpr(
        "xxhash64(id) AS fingerprint", "id AS node"
    )
    edges_df = simhash._hamming_ball_edges(
        distinct_df, simhash.MAX_DISTANCE, simhash.VARIANTS_PER_SHARD
    )
    assert edges_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (3, generate_text(1, 80), "a"),
        (2, generate_text(1, 80), None),
        *[(5, generate_text(2, 80), "b")] * 2,
    ]
    rows += [(None, "x", "c"), (9, None, "d"), (10, "", "e")]
    deduplicated_df = simhash.drop_near_duplicates(
        table(spark, rows, "doc_id int, text string, count string")
    )
    assert collect_sorted_tuples(deduplicated_df) == [rows[1], rows[2], rows[5]]


def test_range_join_matches_all_pairs(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 4)) * 10.0 ** rng.integers(-3, 3, (500, 1))
    points = np.vstack(
        [points, np.repeat(points[:1], 60, axis=0), 1 + rng.normal(0, 0.02, (200, 4))]
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(points), dtype=bool
    )
    labels = reference_connected_components(range(len(points)), adjacency)
    source_df = table(
        spark, enumerate(points.tolist()), "vec_id bigint, embedding array<double>"
    )
    actual = sorted(
        collect_sorted_tuples(
            vector_join.near_duplicates(
                source_df, 0.98, block_vectors=100, pivot_sample=200
            )
        )
    )
    assert actual == [
        (n, adjacency[n].sum(), labels[n], labels[n] == n) for n in range(len(points))
    ]


def test_degenerate_vectors_have_no_neighbors(spark):
    isolated = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 0.0],
    ]
    similar = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.1]),
        (22, [1.0, 1.1]),
        (None, [1.0, 1.0]),
    ]
    rows = [(*row, "x") for row in [*enumerate(isolated), *similar]]
    source_df = table(spark, rows, "vec_id int, embedding array<double>, vector string")
    actual = sorted(collect_sorted_tuples(vector_join.near_duplicates(source_df)))
    assert actual == [
        *((n, 0, n, True) for n in range(len(isolated))),
        *((n, 2, 20, n == 20) for n in (20, 21, 22)),
    ]


def test_pivots_partition_separated_clusters_without_replication():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(20, 64)), 50, axis=0) + rng.normal(
        0, 0.1, (1000, 64)
    )
    vectors = RaggedArray.of_lengths(points.ravel(), np.full(1000, 64))
    home_partitions, replicas = vector_join.Pivots.choose(vectors, 20, 0.95).place(
        vectors
    )
    assert len(set(home_partitions)) == 20 and not replicas.any()
