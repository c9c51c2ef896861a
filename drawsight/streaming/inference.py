"""Streaming labelling, scoring and segmentation using predefined rules and saved models.

Each record is processed independently, so these jobs are stateless and append-only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.operators import numbering
from drawsight.plans.fraud.classifiers import FraudModel
from drawsight.plans.fraud.records import clean_records
from drawsight.plans.personas.segments import SegmentationModel
from drawsight.plans.risk.labels import PAIR_KEY, label_by_worst_metric
from drawsight.plans.risk.levels import level_name
from drawsight.plans.risk.model import score
from drawsight.sources.catalog import ACTIVITY, BEHAVIOUR, CUSTOMERS, PROFILES
from drawsight.sources.exports import append_parquet
from drawsight.sources.schema import BOOLEAN, INT, STRING, Table, columns
from drawsight.sources.tables import Location, among, read_unvalidated, read_table
from drawsight.streaming.runner import FileStreamSource
from drawsight.workspace import materialize_as_parquet

PROVINCE_LABELS = Table(
    "located_labels",
    columns(account=STRING, matched=BOOLEAN, provincename=STRING, label=INT),
)


def label_behaviour(
    spark: SparkSession, inbox: FileStreamSource, profiles: Location, target: str
) -> DataFrame:
    """Label behaviour records by their worst metric and enrich them with the province of each matching profile.

    Profiles are prepared once at startup: counted by join key and province, so a hot key collapses to a few rows, and
    sorted by account, so a small micro-batch reads only a few Parquet pages. Spark handles skew on the stream side.
    """
    profiles_df = read_table(
        spark, profiles, PROFILES.only(*PAIR_KEY, "provincename")
    ).dropna(subset=PAIR_KEY)
    profile_counts_df = materialize_as_parquet(
        profiles_df.groupBy(*profiles_df.columns)
        .count()
        .sortWithinPartitions("account"),
        "profiles",
    )
    has_hot_key = not profile_counts_df.filter(
        F.col("count") > numbering.REPEATS_PER_TASK
    ).isEmpty()

    def process_batch(labelled_df: DataFrame, batch_id: int) -> None:
        joined_df = labelled_df.join(
            profile_counts_df.filter(among(labelled_df, "account")), PAIR_KEY, "left"
        )
        expanded_df = numbering.repeat(
            joined_df, F.coalesce("count", F.lit(1)), "copy", has_hot_key
        )
        append_parquet(
            expanded_df.withColumn("matched", F.isnotnull("count")).to(
                PROVINCE_LABELS.schema
            ),
            target,
            str(batch_id),
        )

    inbox.for_each_batch(
        label_by_worst_metric(inbox.read(spark, BEHAVIOUR)).select(*PAIR_KEY, "label"),
        target,
        process_batch,
    )
    return read_unvalidated(spark, target, PROVINCE_LABELS)


def score_behaviour(
    spark: SparkSession, inbox: FileStreamSource, model: str, target: str
) -> DataFrame:
    """Predict the risk level of each behaviour record with the model saved at ``model``."""
    scored_df = score(PipelineModel.load(model), inbox.read(spark, BEHAVIOUR))
    return inbox.append(
        scored_df.select(
            "account", "level", level_name(F.col("level")).alias("prediction")
        ),
        target,
    )


def score_activity(
    spark: SparkSession, inbox: FileStreamSource, model: str, target: str
) -> DataFrame:
    """Score valid activity records with the fraud model saved at ``model``, excluding its training records."""
    fraud_model = FraudModel.load(spark, model)
    unseen_df = inbox.read(spark, ACTIVITY).filter(
        F.col("row_id") > fraud_model.last_trained_id
    )
    return inbox.append(fraud_model.score(clean_records(unseen_df)), target)


def assign_customers(
    spark: SparkSession, inbox: FileStreamSource, model: str, target: str
) -> DataFrame:
    """Assign customers to segments with the model saved at ``model``, without reclustering."""
    return inbox.append(
        SegmentationModel.load(spark, model).assign(inbox.read(spark, CUSTOMERS)),
        target,
    )
