"""Encoded customer features shared by all persona jobs, and the segmentation model fitted on them."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.operators import kmeans
from drawsight.operators.encoding import FeatureEncoder, min_max, collect_vocabularies
from drawsight.operators.pca import PcaModel, principal_components
from drawsight.operators.points import Points
from drawsight.operators.sampling import take_smallest
from drawsight.operators.silhouette import compute_silhouettes
from drawsight.plans.personas.profiles import (
    FIELDS,
    NUMERIC_FIELDS,
    ONE_HOT_FIELDS,
    prepare_profiles,
    get_usable_profiles,
)
from drawsight.sources import files
from drawsight.sources.schema import BIGINT, DOUBLE, INT, STRING, columns
from drawsight.sources.tables import create_literal_df

log = logging.getLogger(__name__)

PCA_AXES = ("x", "y")


@dataclass(frozen=True)
class CustomerFeatures:
    """Feature vectors of the usable customers. ``fingerprint`` changes when any of those customers changes."""

    points: Points
    encoder: FeatureEncoder
    usable: int
    unusable: int
    fingerprint: str

    def map_components(self) -> PcaModel:
        """Compute the first two principal components."""
        return principal_components(self.points, self.encoder.features, len(PCA_AXES))

    def map_points(self) -> DataFrame:
        """Return each customer's ``id`` and PCA coordinates."""
        coordinates = self.map_components().coordinates(self.points)
        return self.points.rows.select(
            "id", *[value.alias(axis) for axis, value in zip(PCA_AXES, coordinates)]
        )

    def first_points(self, count: int) -> np.ndarray:
        """Return the dense feature vectors of the first ``count`` customers by id."""
        return (
            replace(self.points, rows=self.points.rows.orderBy("id"))
            .take(count)[0]
            .dense()
        )


@contextmanager
def customer_base(
    customers: DataFrame, limit: int | None = None
) -> Iterator[CustomerFeatures]:
    """Encode the usable customers and cache them for subsequent passes.

    A trial run on the first ``limit`` customers by id uses the full vocabularies, so its centres have the same columns.
    """
    selected = customers if limit is None else take_smallest(customers, "id", limit)
    checksum = F.lower(F.hex(F.bit_xor(F.xxhash64("id", *FIELDS))))
    range_aggs = [
        min_max(F.when(F.col("usable"), F.col(name))) for name in NUMERIC_FIELDS
    ]
    summary = prepare_profiles(selected).agg(
        F.count_if("usable"), F.count("*"), checksum, *range_aggs
    )
    usable_count, total_count, fingerprint, *ranges = summary.first()
    log.info("%d of %d customers are unusable", total_count - usable_count, total_count)
    if not usable_count:
        raise ValueError("There are no usable customers.")
    vocabularies = collect_vocabularies(get_usable_profiles(customers), ONE_HOT_FIELDS)
    encoder = FeatureEncoder(dict(zip(NUMERIC_FIELDS, ranges)), vocabularies)
    with encoder.encode(get_usable_profiles(selected)).cached() as points:
        yield CustomerFeatures(
            points, encoder, usable_count, total_count - usable_count, fingerprint
        )


@dataclass(frozen=True)
class SegmentationModel:
    """The scaling ranges, vocabularies and centres needed to assign a customer to a segment."""

    encoder: FeatureEncoder
    centres: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentationModel:
        payload = files.read_json(spark, path)
        return cls(FeatureEncoder(**payload["encoder"]), np.array(payload["centres"]))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(
            spark,
            path,
            {"encoder": asdict(self.encoder), "centres": self.centres.tolist()},
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Return each customer's nearest ``segment`` and ``distance`` (null if not ``usable``), batch or streaming."""
        points = self.encoder.encode(prepare_profiles(customers))
        assignment = F.when(
            F.col("usable"), kmeans.nearest_centre(points, self.centres)
        )
        return points.rows.withColumn("placed", assignment).select(
            "id", "usable", "placed.*"
        )


def assign_segments(points: Points, centres: np.ndarray) -> DataFrame:
    """Return each point's ``id``, nearest ``segment`` and ``distance``."""
    return points.rows.withColumn(
        "placed", kmeans.nearest_centre(points, centres)
    ).select("id", "placed.*")


def compute_segment_centres(customers: DataFrame, k: int, seed: int) -> DataFrame:
    """Compute each segment's ``centre`` per feature in original units, along with the ``overall`` mean.

    For a one-hot feature, both are the share of customers who have that value.
    """
    with customer_base(customers) as features:
        clustering = kmeans.fit(features.points, features.usable, [k], seed)[k]
    centres = features.encoder.unscale(clustering.means)
    overall_means = np.average(centres, axis=0, weights=clustering.sizes)
    rows = [
        (segment, members, *feature_stats)
        for segment, members in enumerate(clustering.sizes)
        for feature_stats in zip(
            features.encoder.features, centres[segment], overall_means
        )
    ]
    schema = columns(
        segment=INT, members=BIGINT, feature=STRING, centre=DOUBLE, overall=DOUBLE
    )
    return create_literal_df(customers.sparkSession, rows, schema)


def compute_pca_loadings(customers: DataFrame) -> DataFrame:
    """Compute the loading of each non-constant feature on the first two principal components."""
    with customer_base(customers) as features:
        pca_model = features.map_components()
    loadings = [
        (component, feature, loading, share)
        for component, (row, share) in enumerate(
            zip(pca_model.loadings, pca_model.variance_shares), 1
        )
        for feature, loading, varies in zip(
            features.encoder.features, row, features.encoder.varies
        )
        if varies
    ]
    schema = columns(
        component=INT, feature=STRING, loading=DOUBLE, variance_share=DOUBLE
    )
    return create_literal_df(customers.sparkSession, loadings, schema)


def compute_category_silhouette(
    customers: DataFrame, category: str, seed: int
) -> DataFrame:
    """Compute the member count and mean silhouette of each ``category`` value, treating the values as clusters."""
    with customer_base(customers) as features:
        values = features.encoder.vocabularies[category]
        grouped = replace(
            features.points,
            rows=features.points.rows.withColumn(
                "group", features.encoder.value_number(category)
            ),
        )
        sizes, sums = compute_silhouettes(grouped, {"group": len(values)}, seed)[
            "group"
        ]
    schema = columns(**{category: STRING}, members=BIGINT, silhouette=DOUBLE)
    return create_literal_df(
        customers.sparkSession, zip(values, sizes, sums / sizes), schema
    )
