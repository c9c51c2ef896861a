"""Standard persona queries over a data directory. Jobs write to a new folder in the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawsight.operators.encoding import to_sparse_matrix
from drawsight.operators.sampling import take_smallest
from drawsight.plans.personas import jobs, profiles, segments
from drawsight.sources.catalog import CUSTOMERS
from drawsight.sources.tables import load
from drawsight.workspace import new_scratch_path

SEED = 42
NUM_SEGMENTS = 5
ELBOW_KS = range(1, 10)
SILHOUETTE_KS = range(2, 6)
TRIAL_CUSTOMER_LIMIT = 1_000


def job_persona_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable customer to a segment."""
    return jobs.segment_customers(
        spark, *_get_source_and_output_paths(spark, data_dir), NUM_SEGMENTS, SEED
    )


def job_persona_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each segment as a readable persona."""
    return jobs.describe_segments(
        spark, *_get_source_and_output_paths(spark, data_dir), NUM_SEGMENTS, SEED
    )


def job_persona_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the 2D PCA projection."""
    return jobs.cluster_projected_customers(
        spark, *_get_source_and_output_paths(spark, data_dir), NUM_SEGMENTS, SEED
    )


def job_persona_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable customer's PCA coordinates for a scatter plot."""
    return jobs.project_customers(spark, *_get_source_and_output_paths(spark, data_dir))


def job_persona_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve for one to nine segments."""
    return jobs.compute_elbow_curve(
        spark, *_get_source_and_output_paths(spark, data_dir), ELBOW_KS, SEED
    )


def job_persona_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for two to five segments in the PCA projection."""
    return jobs.run_silhouette_sweep(
        spark, *_get_source_and_output_paths(spark, data_dir), SILHOUETTE_KS, SEED
    )


def persona_kmeans_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run deterministic, resumable k-means initialized from the first five usable customers."""
    return jobs.refine_segments(
        spark, *_get_source_and_output_paths(spark, data_dir), NUM_SEGMENTS
    )


def persona_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's centre, in original units, with the mean of all customers."""
    return segments.compute_segment_centres(
        load(spark, data_dir, CUSTOMERS), NUM_SEGMENTS, SEED
    )


def persona_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of the two principal components."""
    return segments.compute_pca_loadings(load(spark, data_dir, CUSTOMERS))


def persona_group_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for customers grouped by their stated risk appetite."""
    return segments.compute_category_silhouette(
        load(spark, data_dir, CUSTOMERS), "risk", SEED
    )


def persona_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the encoded and scaled customer feature matrix."""
    usable_profiles = profiles.get_usable_profiles(load(spark, data_dir, CUSTOMERS))
    return to_sparse_matrix(
        usable_profiles, profiles.NUMERIC_FIELDS, profiles.ONE_HOT_FIELDS
    )


def persona_region_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the typical customer in each region."""
    return profiles.describe_groups(
        profiles.get_usable_profiles(load(spark, data_dir, CUSTOMERS)), "address"
    )


def persona_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of each categorical customer field."""
    return profiles.vocabularies(load(spark, data_dir, CUSTOMERS))


def persona_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first customers by id, the input of a trial segmentation."""
    trial_customers = take_smallest(
        load(spark, data_dir, CUSTOMERS), "id", TRIAL_CUSTOMER_LIMIT
    )
    # An unpartitioned window is safe here because the row limit has already been applied.
    position = F.row_number().over(Window.orderBy("id")).alias("position")
    return trial_customers.select("id", position, "name", "gender", "age", "login_date")


def _get_source_and_output_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return CUSTOMERS.path(data_dir), new_scratch_path(spark, "personas")
