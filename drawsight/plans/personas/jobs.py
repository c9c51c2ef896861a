"""Persona jobs. Each job writes to an output folder and returns its main table.

A run is identified by its input customers and settings, so reruns append nothing. Every job writes the
usable and unusable row counts to ``<output>/quality``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from drawsight.functions.arrays import constant_array
from drawsight.functions.text import join_fields
from drawsight.operators import kmeans
from drawsight.operators.encoding import FeatureEncoder
from drawsight.operators.points import Points
from drawsight.operators.silhouette import compute_silhouettes
from drawsight.plans.personas.profiles import FIELDS, describe_centres
from drawsight.plans.personas.segments import (
    PCA_AXES,
    CustomerFeatures,
    SegmentationModel,
    assign_segments,
    customer_base,
)
from drawsight.sources import files
from drawsight.sources.catalog import CUSTOMERS
from drawsight.sources.exports import append_csv, append_lines
from drawsight.sources.schema import BIGINT, DOUBLE, INT, columns
from drawsight.sources.tables import (
    Location,
    create_literal_df,
    publish_result,
    read_table,
)
from drawsight.workspace import cached

_GRID_CELLS_PER_STDDEV = 20
_PROJECTED_CENTRES_SCHEMA = columns(
    k=INT, segment=INT, members=BIGINT, centre_x=DOUBLE, centre_y=DOUBLE
)


def segment_customers(
    spark: SparkSession,
    source: Location,
    output: str,
    k: int,
    seed: int,
    limit: int | None = None,
) -> DataFrame:
    """Cluster the customers, or the first ``limit`` by id, into k segments and append the centres to a CSV."""
    with _load_customer_features(spark, source, output, limit) as features:
        centres = kmeans.fit(features.points, features.usable, [k], seed)[k].centres
        _append_centres(
            spark,
            centres,
            features.encoder,
            f"{output}/centres_k{k}.csv",
            _build_run_name(features, seed),
        )
        return publish_result(
            assign_segments(features.points, centres), output, f"segments_k{k}"
        )


def fit_and_save_segmentation(
    spark: SparkSession, source: Location, output: str, k: int, seed: int
) -> str:
    """Fit and save a k-segment model for assigning new customers, and return the path of the saved file."""
    with _load_customer_features(spark, source, output) as features:
        path = f"{output}/segmentations/k{k}-{_build_run_name(features, seed)}.json"
        if not files.exists(spark, path):
            SegmentationModel(
                features.encoder,
                kmeans.fit(features.points, features.usable, [k], seed)[k].centres,
            ).save(spark, path)
        return path


def describe_segments(
    spark: SparkSession, source: Location, output: str, k: int, seed: int
) -> DataFrame:
    """Describe each of k segments as a persona, appending the personas as text lines and the centres as CSV."""
    with _load_customer_features(spark, source, output) as features:
        clustering = kmeans.fit(features.points, features.usable, [k], seed)[k]
    centre_rows = zip(
        range(k), clustering.sizes, features.encoder.unscale(clustering.means).tolist()
    )
    centres = create_literal_df(
        spark,
        centre_rows,
        columns(segment=INT, members=BIGINT, centre=ArrayType(DOUBLE)),
    )
    personas = describe_centres(
        centres.filter(F.col("members") > 0), features.encoder
    ).coalesce(1)
    run = _build_run_name(features, seed)
    append_lines(
        personas, join_fields(" ", *FIELDS), f"{output}/personas_k{k}.txt", run
    )
    _append_centres(
        spark,
        clustering.means,
        features.encoder,
        f"{output}/persona_centres_k{k}.csv",
        run,
    )
    return publish_result(personas, output, f"personas_k{k}")


def refine_segments(
    spark: SparkSession,
    source: Location,
    output: str,
    k: int,
    iterations: int = 20,
    start: str | None = None,
) -> DataFrame:
    """Run deterministic k-means, initialized from the saved model at ``start`` or the first k customers by id.

    The centres are checkpointed after every iteration, and a restart resumes from the last checkpoint.
    """
    with _load_customer_features(spark, source, output) as features:
        centres = (
            _load_saved_centres(spark, start, features.encoder, k)
            if start
            else features.first_points(k)
        )
        folder = f"{output}/iterations/{features.fingerprint}-{hashlib.sha256(centres.tobytes()).hexdigest()[:16]}"
        for iteration in range(1, iterations + 1):
            path, previous_centres = f"{folder}/{iteration:04d}.json", centres
            if not files.exists(spark, path):
                SegmentationModel(
                    features.encoder,
                    kmeans.measure(features.points, [previous_centres])[0].means,
                ).save(spark, path)
            centres = SegmentationModel.load(spark, path).centres
            if np.abs(centres - previous_centres).max() <= kmeans.TIE_TOLERANCE:
                break
        return publish_result(
            assign_segments(features.points, centres), output, f"refined_segments_k{k}"
        )


def compute_elbow_curve(
    spark: SparkSession, source: Location, output: str, ks: Sequence[int], seed: int
) -> DataFrame:
    """Compute the mean distance to the nearest centre for each k. A good k is where the curve flattens."""
    with _load_customer_features(spark, source, output) as features:
        fitted = kmeans.fit(features.points, features.usable, ks, seed)
    curve = [
        (k, features.usable, result.mean_distance, result.mean_squared)
        for k, result in fitted.items()
    ]
    schema = columns(k=INT, customers=BIGINT, mean_distance=DOUBLE, mean_squared=DOUBLE)
    return publish_result(
        create_literal_df(spark, curve, schema).coalesce(1), output, "elbow"
    )


def project_customers(spark: SparkSession, source: Location, output: str) -> DataFrame:
    """Project each customer onto the first two principal components."""
    with _load_customer_features(spark, source, output) as features:
        return publish_result(features.map_points(), output, "projection")


def cluster_projected_customers(
    spark: SparkSession, source: Location, output: str, k: int, seed: int
) -> DataFrame:
    """Cluster the customers in the 2D PCA projection, so that the segments are compact when plotted."""
    with _load_customer_features(spark, source, output) as features, cached(
        features.map_points()
    ) as projected:
        pca_points = Points.from_columns(projected, PCA_AXES)
        fitted = kmeans.fit(pca_points, features.usable, [k], seed)
        publish_result(
            _build_projected_centres_df(spark, fitted), output, f"map_centres_k{k}"
        )
        centre = F.get(
            constant_array(fitted[k].centres.tolist(), "array<double>"), "segment"
        )
        assigned = pca_points.rows.withColumn(
            "segment", kmeans.nearest_centre(pca_points, fitted[k].centres)["segment"]
        )
        points = assigned.select(
            "id",
            *PCA_AXES,
            "segment",
            centre[0].alias("centre_x"),
            centre[1].alias("centre_y"),
        )
        return publish_result(points, output, f"map_points_k{k}")


def run_silhouette_sweep(
    spark: SparkSession, source: Location, output: str, ks: Sequence[int], seed: int
) -> DataFrame:
    """Cluster the PCA projection for each k and return the centres with that k's silhouette score (1 is best)."""
    with _load_customer_features(spark, source, output) as features, cached(
        features.map_points()
    ) as projected:
        pca_points = Points.from_columns(projected, PCA_AXES)
        fitted = kmeans.fit(pca_points, features.usable, ks, seed)
        column_names = {k: f"segment_k{k}" for k in fitted}
        segments = {
            column_names[k]: kmeans.nearest_centre(pca_points, fitted[k].centres)[
                "segment"
            ]
            for k in fitted
        }
        assigned = publish_result(
            pca_points.rows.withColumns(segments).select("id", *PCA_AXES, *segments),
            output,
            "sweep_points",
        )
    cell_size = (
        min(result.mean_distance for result in fitted.values()) / _GRID_CELLS_PER_STDDEV
    )
    scores = compute_silhouettes(
        Points.from_columns(assigned, PCA_AXES),
        {name: k for k, name in column_names.items()},
        seed,
        cell_size,
    )
    silhouette_by_k = F.map_from_arrays(
        F.lit(list(column_names)),
        F.lit([float(s.sums.sum()) / features.usable for s in scores.values()]),
    )
    sweep = _build_projected_centres_df(spark, fitted).withColumn(
        "silhouette", F.element_at(silhouette_by_k, F.col("k"))
    )
    return publish_result(sweep, output, "sweep")


@contextmanager
def _load_customer_features(
    spark: SparkSession, source: Location, output: str, limit: int | None = None
) -> Iterator[CustomerFeatures]:
    customers = read_table(spark, source, CUSTOMERS.only("id", *FIELDS))
    with customer_base(customers, limit) as features:
        report_path = f"{output}/quality/{features.fingerprint}.json"
        if not files.exists(spark, report_path):
            files.write_json(
                spark,
                report_path,
                {"usable_rows": features.usable, "unusable_rows": features.unusable},
            )
        yield features


def _build_run_name(features: CustomerFeatures, seed: int) -> str:
    return f"{features.fingerprint}-seed{seed}"


def _append_centres(
    spark: SparkSession,
    centres: np.ndarray,
    encoder: FeatureEncoder,
    folder: str,
    run: str,
) -> None:
    """Append one CSV row per centre, in original units and schema order, with categories as per-value shares."""
    feature_order = [
        position for name in FIELDS for position in encoder.positions[name]
    ]
    rows = [(centre,) for centre in encoder.unscale(centres)[:, feature_order].tolist()]
    append_csv(
        create_literal_df(spark, rows, columns(centre=ArrayType(DOUBLE))).coalesce(1),
        folder,
        run,
    )


def _load_saved_centres(
    spark: SparkSession, path: str, encoder: FeatureEncoder, k: int
) -> np.ndarray:
    model = SegmentationModel.load(spark, path)
    if len(model.centres) != k:
        raise ValueError(f"{path} has {len(model.centres)} centres, not {k}.")
    return encoder.adopt(model.centres, model.encoder)


def _build_projected_centres_df(
    spark: SparkSession, fitted: dict[int, kmeans.Clustering]
) -> DataFrame:
    centres = [
        (k, segment, result.sizes[segment], *result.centres[segment])
        for k, result in fitted.items()
        for segment in range(k)
    ]
    return create_literal_df(spark, centres, _PROJECTED_CENTRES_SCHEMA).coalesce(1)
