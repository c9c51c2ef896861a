"""Tests for segmentation, PCA and silhouette scores against NumPy reference implementations."""

import json
import math
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from drawsight.operators import encoding, kmeans, sums
from drawsight.operators.points import Points
from drawsight.operators.silhouette import compute_silhouettes
from drawsight.plans.personas import jobs, queries
from drawsight.plans.personas.profiles import (
    FIELDS,
    NUMERIC_FIELDS,
    ONE_HOT_FIELDS,
    TIME_FIELDS,
)
from drawsight.plans.personas.segments import SegmentationModel
from drawsight.sources.catalog import CUSTOMERS
from drawsight.sources.schema import BIGINT, DOUBLE, INT, columns
from drawsight.sources.tables import create_literal_df, load
from tests.helpers import (
    assert_same_rows,
    collect_records,
    read_records,
    collect_sorted_tuples,
)


def as_profile(row):
    """Return the row with binary fields encoded as 0/1 and times bucketed by hour, or None if it is invalid."""
    gender = {"男": 0, "女": 1}.get(row["gender"])
    marriage = {"已婚": 0, "未婚": 1}.get(row["marriage"])
    row = row | {"gender": gender, "marriage": marriage}
    for name in TIME_FIELDS:
        hour_match = re.match("[0-9]{2}", row[name] or "")
        row[name] = (
            hour_match and ["00-07", "08-15", "other"][min(2, int(hour_match[0]) // 8)]
        )
    is_valid = all(row[name] is not None for name in FIELDS) and all(
        math.isfinite(row[name]) for name in NUMERIC_FIELDS
    )
    return row if is_valid else None


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "wide_dir"])
def base(request):
    folder = request.getfixturevalue(request.param)
    raw_rows = sorted(read_records(folder, CUSTOMERS), key=lambda row: row["id"])
    rows = [profile for profile in map(as_profile, raw_rows) if profile]
    features = {name: [row[name] for row in rows] for name in NUMERIC_FIELDS}
    for name in ONE_HOT_FIELDS:
        features |= {
            f"{name}={value}": [row[name] == value for row in rows]
            for value in {row[name] for row in rows}
        }
    features = {
        name: np.array(values, float)
        for name, values in sorted(features.items())
        if len(set(values)) > 1
    }
    matrix = np.column_stack(
        [(values - values.min()) / np.ptp(values) for values in features.values()]
    )
    left_vectors, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    components = np.array(
        [
            component * np.sign(component[np.abs(component).round(10).argmax()])
            for component in components[:2]
        ]
    )
    return SimpleNamespace(
        folder=folder,
        source=CUSTOMERS.path(folder),
        rows=rows,
        unusable=len(raw_rows) - len(rows),
        names=list(features),
        # With thousands of features, PCA scores preserve distances (up to rounding) in far fewer columns.
        matrix=(
            left_vectors * singular_values if request.param == "wide_dir" else matrix
        ),
        axes=components,
        shares=singular_values[:2] ** 2 / (singular_values @ singular_values),
        plane=(matrix - matrix.mean(axis=0)) @ components.T,
    )


def collect_array_by_id(df, *column_names):
    table = df.toArrow().sort_by("id")
    return np.column_stack([table[name].to_numpy() for name in column_names]).squeeze()


def pairwise_distances(matrix, others):
    return np.stack(
        [np.linalg.norm(matrix - other, axis=1) for other in others], axis=1
    )


def reference_kmeans(matrix, centroids, max_iterations):
    for _ in range(max_iterations):
        assignments = (
            (np.vecdot(centroids, centroids) - 2 * matrix @ centroids.T)
            .round(11)
            .argmin(axis=1)
        )
        new_centroids = np.array(
            [
                matrix[assignments == j].mean(axis=0) if j in assignments else centroid
                for j, centroid in enumerate(centroids)
            ]
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def best_reference_kmeans_cost(matrix, k):
    rng = np.random.default_rng(k)
    runs = [
        reference_kmeans(matrix, rng.choice(matrix, k, replace=False), 30)
        for _ in range(10)
    ]
    return min(
        np.mean(pairwise_distances(matrix, centroids).min(axis=1) ** 2)
        for centroids in runs
    )


def reference_silhouette_scores(matrix, labels):
    gram = matrix @ matrix.T
    membership = np.unique(labels)[:, None] == labels
    distances = np.sqrt(
        (gram.diagonal()[:, None] + gram.diagonal() - 2 * gram).clip(min=0)
    )
    distance_sums = membership @ distances
    cluster_sizes = membership.sum(axis=1)[:, None]
    own_cluster_size = (membership * cluster_sizes).sum(axis=0)
    intra_cluster = (membership * distance_sums).sum(axis=0) / np.maximum(
        own_cluster_size - 1, 1
    )
    inter_cluster = np.where(membership, np.inf, distance_sums / cluster_sizes).min(
        axis=0
    )
    return np.where(
        own_cluster_size > 1,
        (inter_cluster - intra_cluster) / np.maximum(intra_cluster, inter_cluster),
        0,
    )


def test_pca_projection_and_loadings_match_svd(spark, base):
    assert collect_array_by_id(
        queries.job_persona_pca(spark, base.folder), "x", "y"
    ) == pytest.approx(base.plane, abs=1e-8)
    expected = [
        (component_number, name, float(loading), float(variance_ratio))
        for component_number, (component, variance_ratio) in enumerate(
            zip(base.axes, base.shares), 1
        )
        for name, loading in zip(base.names, component)
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.persona_pca_loadings(spark, base.folder)),
        expected,
        tolerance=1e-8,
    )


def test_segmentation_cost_is_near_reference_and_centroids_are_appended_once(
    spark, base, tmp_path
):
    for _ in range(2):
        result_df = jobs.segment_customers(
            spark, base.source, str(tmp_path), k=5, seed=1
        )
    segments = collect_array_by_id(result_df, "segment")
    distances = collect_array_by_id(result_df, "distance")
    centroids = np.array(
        [base.matrix[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert collect_array_by_id(result_df, "id").tolist() == [
        row["id"] for row in base.rows
    ]
    assert distances == pytest.approx(
        np.linalg.norm(base.matrix - centroids[segments], axis=1), abs=0.05
    )
    assert np.mean(distances**2) <= 1.1 * best_reference_kmeans_cost(base.matrix, 5)

    (centroids_path,) = (tmp_path / "centres_k5.csv").glob("*/*.csv")
    ages = np.array([row["age"] for row in base.rows])
    mean_ages = [ages[segments == segment].mean() for segment in range(5)]
    assert np.loadtxt(centroids_path, delimiter=",")[:, 1] == pytest.approx(
        mean_ages, abs=1
    )
    (quality_path,) = (tmp_path / "quality").glob("*.json")
    assert json.loads(quality_path.read_text()) == {
        "usable_rows": len(base.rows),
        "unusable_rows": base.unusable,
    }


def test_segmentation_limit_selects_first_customers_by_id(spark, data_dir, tmp_path):
    first_customers = sorted(
        read_records(data_dir, CUSTOMERS), key=lambda row: row["id"]
    )[:50]
    result_df = jobs.segment_customers(
        spark, CUSTOMERS.path(data_dir), str(tmp_path), k=2, seed=1, limit=50
    )
    assert collect_array_by_id(result_df, "id").tolist() == [
        row["id"] for row in first_customers if as_profile(row)
    ]


def test_personas_match_segment_means_and_modes(spark, base, tmp_path):
    segments = collect_array_by_id(
        jobs.segment_customers(spark, base.source, str(tmp_path), k=5, seed=1),
        "segment",
    )
    for _ in range(2):
        personas = collect_records(
            jobs.describe_segments(spark, base.source, str(tmp_path), k=5, seed=1)
        )
    for persona in personas:
        members = [
            row
            for row, segment in zip(base.rows, segments)
            if segment == persona["segment"]
        ]
        expected = {
            name: np.mean([row[name] for row in members]) for name in NUMERIC_FIELDS
        }
        for name in ONE_HOT_FIELDS:
            expected[name] = Counter(sorted(row[name] for row in members)).most_common(
                1
            )[0][0]
        expected["gender"] = "男" if expected["gender"] < 0.5 else "女"
        expected["marriage"] = "未婚" if expected["marriage"] > 0.5 else "已婚"
        assert persona == pytest.approx(
            {"segment": persona["segment"], "members": len(members), **expected}
        )
    lines = sorted(
        " ".join(str(persona[name]) for name in FIELDS) + "\n" for persona in personas
    )
    (personas_path,) = (tmp_path / "personas_k5.txt").glob("*/*.txt")
    assert len(lines) == 5 and all(
        line in personas_path.read_text(encoding="utf-8") for line in lines
    )


def test_weighted_mean_of_unscaled_centroids_equals_overall_mean(spark, base):
    centroid_rows = collect_records(queries.persona_segment_centres(spark, base.folder))
    expected = {
        "income": np.mean([row["income"] for row in base.rows]),
        "login_time=08-15": np.mean(
            [row["login_time"] == "08-15" for row in base.rows]
        ),
    }
    for feature, mean in expected.items():
        feature_rows = [row for row in centroid_rows if row["feature"] == feature]
        assert [row["overall"] for row in feature_rows] == pytest.approx([mean] * 5)
        assert sum(
            row["centre"] * row["members"] for row in feature_rows
        ) == pytest.approx(mean * len(base.rows))


def test_elbow_curve_is_exact_for_one_segment_and_near_reference_for_more(spark, base):
    curve = {
        row["k"]: row
        for row in collect_records(queries.job_persona_elbow(spark, base.folder))
    }
    distances = np.linalg.norm(base.matrix - base.matrix.mean(axis=0), axis=1)
    assert list(curve[1].values()) == pytest.approx(
        [1, len(distances), distances.mean(), np.mean(distances**2)], rel=1e-10
    )
    for k in range(2, 10):
        assert curve[k]["mean_squared"] <= min(
            curve[1]["mean_squared"], 1.1 * best_reference_kmeans_cost(base.matrix, k)
        )


def test_persona_map_clusters_pca_projection(spark, base):
    result_df = queries.job_persona_map(spark, base.folder)
    segments = collect_array_by_id(result_df, "segment")
    assigned_centroids = collect_array_by_id(result_df, "centre_x", "centre_y")
    centroids = np.array(
        [assigned_centroids[segments == segment][0] for segment in range(5)]
    )
    assert collect_array_by_id(result_df, "x", "y") == pytest.approx(
        base.plane, abs=1e-8
    )
    assert np.array_equal(
        segments, pairwise_distances(base.plane, centroids).argmin(axis=1)
    )
    assert (
        np.linalg.norm(
            reference_kmeans(base.plane, centroids, 1) - centroids, axis=1
        ).max()
        <= 0.02
    )
    assert np.mean(
        np.sum((base.plane - assigned_centroids) ** 2, axis=1)
    ) <= 1.1 * best_reference_kmeans_cost(base.plane, 5)


def test_silhouette_sweep_matches_pairwise_reference(spark, base, tmp_path):
    sweep = collect_records(
        jobs.run_silhouette_sweep(
            spark, base.source, str(tmp_path), range(2, 6), seed=1
        )
    )
    points_df = spark.read.parquet(str(tmp_path / "sweep_points.parquet"))
    for k in range(2, 6):
        segments, rows = collect_array_by_id(points_df, f"segment_k{k}"), [
            row for row in sweep if row["k"] == k
        ]
        assert {row["segment"]: row["members"] for row in rows} == Counter(segments)
        expected = reference_silhouette_scores(base.plane, segments).mean()
        assert [row["silhouette"] for row in rows] == pytest.approx(
            [expected] * k, abs=0.005
        )


def test_risk_group_silhouettes_match_pairwise_reference(spark, base):
    groups = np.array([row["risk"] for row in base.rows], object)
    scores = reference_silhouette_scores(base.matrix, groups)
    expected = [
        (risk, count, float(scores[groups == risk].mean()))
        for risk, count in Counter(groups).items()
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.persona_group_silhouette(spark, base.folder)),
        expected,
        tolerance=0.005,
    )


def test_refine_segments_resumes_from_checkpoint_after_interruption(
    spark, base, tmp_path, stop_at
):
    expected = pairwise_distances(
        base.matrix, reference_kmeans(base.matrix, base.matrix[:5], 20)
    )
    with stop_at(kmeans, "measure", call=3):
        jobs.refine_segments(spark, base.source, str(tmp_path), k=5)
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("iterations/*/*.json")
    }
    result_df = jobs.refine_segments(spark, base.source, str(tmp_path), k=5)
    assert len(checkpoint_mtimes) == 2 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in checkpoint_mtimes.items()
    )
    assert np.array_equal(
        collect_array_by_id(result_df, "segment"), expected.round(9).argmin(axis=1)
    )
    assert collect_array_by_id(result_df, "distance") == pytest.approx(
        expected.min(axis=1), abs=1e-9
    )


def test_saved_model_preserves_segment_ids_on_new_data(
    spark, small_dir, data_dir, tmp_path
):
    model_path = jobs.fit_and_save_segmentation(
        spark, CUSTOMERS.path(data_dir), str(tmp_path), k=5, seed=1
    )
    assigned_df = (
        SegmentationModel.load(spark, model_path)
        .assign(load(spark, small_dir, CUSTOMERS))
        .filter("usable")
    )
    refined_df = jobs.refine_segments(
        spark, CUSTOMERS.path(small_dir), str(tmp_path), k=5, start=model_path
    )
    assert (
        np.mean(
            collect_array_by_id(assigned_df, "segment")
            == collect_array_by_id(refined_df, "segment")
        )
        > 0.9
    )


def make_1d_points(spark, *x_group_pairs):
    rows = [(index, float(x), group) for index, (x, group) in enumerate(x_group_pairs)]
    return Points.from_columns(
        create_literal_df(spark, rows, columns(id=BIGINT, x=DOUBLE, group=INT)), ["x"]
    )


@pytest.mark.parametrize("collected_cells", [0, sums.MAX_COLLECTED_CELLS])
def test_kmeans_and_silhouette_match_known_values_for_two_clusters(
    spark, monkeypatch, collected_cells
):
    monkeypatch.setattr(sums, "MAX_COLLECTED_CELLS", collected_cells)
    points = make_1d_points(spark, (0, 0), (1, 0), (10, 1), (11, 1))
    assert [
        result.mean_distance
        for result in kmeans.fit(points, 4, [1, 2, 6], seed=1).values()
    ] == [5, 0.5, 0]
    assert compute_silhouettes(points, {"group": 2}, seed=1)[
        "group"
    ].sums.sum() / 4 == pytest.approx(0.899749)


@pytest.mark.parametrize(
    "rows", [[(0, 0), (5, 0)], [(0, 0), (5, 1)], [(3, 0), (3, 0), (3, 1), (3, 1)]]
)
def test_undefined_silhouettes_are_zero(spark, rows):
    assert compute_silhouettes(make_1d_points(spark, *rows), {"group": 3}, seed=1)[
        "group"
    ].sums.tolist() == [0, 0, 0]


def test_kmeans_finds_rare_clusters_missed_by_seeding_sample(spark):
    df = spark.range(100_000).withColumn(
        "x", F.when(F.col("id") < 5, F.col("id") * 1.0).otherwise(0.0)
    )
    fitted = kmeans.fit(Points.from_columns(df, ["x"]), 100_000, [5], seed=1)[5]
    assert sorted(fitted.sizes) == [1, 1, 1, 1, 99_996]


def test_kmeans_cost_is_near_reference_with_sampled_initialization(
    spark, base, monkeypatch
):
    monkeypatch.setattr(kmeans, "SEEDING_SAMPLE", len(base.rows) // 5)
    distances = collect_array_by_id(
        queries.job_persona_segments(spark, base.folder), "distance"
    )
    assert np.mean(distances**2) <= 1.1 * best_reference_kmeans_cost(base.matrix, 5)


def test_outliers_do_not_bias_silhouette_estimate(spark):
    rng = np.random.default_rng(0)
    groups = np.arange(8_004) % 2
    coordinates = rng.normal(size=(8_004, 2)) + 5 * groups[:, None] * [1, 0]
    coordinates[:4] = [[300, 0], [0, -250], [-40, 40], [1_000, 1_000]]
    mean_distances = (
        np.array(
            [
                np.bincount(groups, np.hypot(*(coordinates - point).T))
                for point in coordinates
            ]
        )
        / 4_002
    )
    intra_cluster = mean_distances[range(8_004), groups] * 4_002 / 4_001
    inter_cluster = mean_distances[range(8_004), 1 - groups]
    expected = (
        np.bincount(
            groups,
            (inter_cluster - intra_cluster) / np.maximum(intra_cluster, inter_cluster),
        )
        / 4_002
    )
    df = create_literal_df(
        spark,
        zip(range(8_004), *coordinates.T, groups),
        columns(id=BIGINT, x=DOUBLE, y=DOUBLE, group=INT),
    )
    with Points.from_columns(df, ["x", "y"]).cached(["group"]) as points:
        for seed in range(38, 48):
            assert compute_silhouettes(points, {"group": 2}, seed)[
                "group"
            ].sums / 4_002 == pytest.approx(expected, abs=0.005)


def test_collect_vocabularies_raises_when_cardinality_exceeds_memory_limit(
    spark, monkeypatch
):
    df = spark.range(2_001).withColumn("text", F.col("id").cast("string"))
    assert len(encoding.collect_vocabularies(df, ["text"])["text"]) == 2_001
    monkeypatch.setattr(encoding, "COLLECTED_BYTES_PER_VALUE", 1 << 20)
    with pytest.raises(ValueError, match="free text"):
        encoding.collect_vocabularies(df, ["text"])
