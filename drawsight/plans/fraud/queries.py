"""Standard fraud queries over a data directory. Jobs write to a new scratch directory in the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.operators.sampling import take_smallest
from drawsight.plans.fraud import classifiers, feeds, jobs, parsing, records
from drawsight.sources.catalog import ACTIVITY, FILE_LINES, MEMBERS, TRADES
from drawsight.sources.tables import load
from drawsight.workspace import new_scratch_path

SEED = 42
TRIAL_SAMPLE_SIZE = 30_000


def job_fraud_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the three fraud classifiers."""
    return jobs.compare_classifiers(
        spark, ACTIVITY.path(data_dir), new_scratch_path(spark, "fraud-models"), SEED
    )


def job_login_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic login per trade."""
    return jobs.login_feed(
        spark, TRADES.path(data_dir), new_scratch_path(spark, "logins"), SEED
    )


def job_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic message per member."""
    return jobs.text_feed(
        spark,
        MEMBERS.path(data_dir),
        FILE_LINES.path(data_dir),
        new_scratch_path(spark, "texts"),
        SEED,
    )


def job_fraud_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fraud service request for every registration and trade."""
    return jobs.write_requests(
        spark,
        MEMBERS.path(data_dir),
        TRADES.path(data_dir),
        new_scratch_path(spark, "requests"),
    )


def fraud_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's weights. Features with a positive weight indicate fraud."""
    with classifiers.training(load(spark, data_dir, ACTIVITY)) as training_data:
        return training_data.fit_logistic().weights(spark)


def fraud_svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SVM predictions for the test set, with margins for prioritizing review."""
    with classifiers.training(load(spark, data_dir, ACTIVITY)) as training_data:
        return training_data.svm_predictions(SEED)


def fraud_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from a fully grown decision tree."""
    with classifiers.training(load(spark, data_dir, ACTIVITY)) as training_data:
        return training_data.tree_predictions(SEED)


def fraud_clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and encoded records with their train/test assignment."""
    return records.build_feature_table(load(spark, data_dir, ACTIVITY))


def fraud_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing and malformed values in each numeric column."""
    return records.profile_missing_values(load(spark, data_dir, ACTIVITY))


def fraud_working_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``TRIAL_SAMPLE_SIZE`` valid records by ``row_id``, for a quick trial."""
    valid_df = records.filter_valid_records(load(spark, data_dir, ACTIVITY))
    return take_smallest(
        valid_df.select(
            "row_id", *records.CATEGORY_INDEX_COLUMNS, "gender", records.LABEL_COLUMN
        ),
        "row_id",
        TRIAL_SAMPLE_SIZE,
    )


def phrase_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrases that the text feed samples from."""
    lines_df = load(spark, data_dir, FILE_LINES).filter(
        F.col("file_name") == jobs.PHRASE_FILE
    )
    return feeds.phrases(lines_df).select(
        "line_id", "position", "phrase", F.octet_length("phrase").alias("n_bytes")
    )


def trade_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's timestamp and the time elapsed since its member registered."""
    return parsing.parse_trade_times(
        load(spark, data_dir, TRADES), load(spark, data_dir, MEMBERS)
    )
