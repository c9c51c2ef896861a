"""Fraud classifiers trained on the same unscaled features: logistic regression, RBF-kernel SVM and decision tree."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.operators import metrics
from drawsight.operators.encoding import (
    IDENTITY_RANGE,
    FeatureEncoder,
    collect_vocabularies,
)
from drawsight.operators.linear import KernelSvm, LogisticClassifier
from drawsight.operators.points import Points
from drawsight.plans.fraud.records import CATEGORY_INDEX_COLUMNS, TrainTestSplit, split
from drawsight.sources import files
from drawsight.sources.catalog import ACTIVITY_METRICS
from drawsight.sources.schema import DOUBLE, STRING, columns
from drawsight.sources.tables import create_literal_df
from drawsight.workspace import run_concurrently

NUMERIC_FEATURES = (*ACTIVITY_METRICS, "gender")
# Inverse regularization strength (C): the weight of the training loss relative to the penalty term.
LOGISTIC_COST = 0.001
SVM_COST = 1.0
# The maximum tree depth Spark supports, and the number of bins for candidate splits per feature.
TREE_DEPTH = 30
TREE_BINS = 128


@dataclass(frozen=True)
class FraudModel:
    """A fitted logistic classifier with its feature encoder and the id of the last training record."""

    encoder: FeatureEncoder
    logistic: LogisticClassifier
    last_trained_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        payload = files.read_json(spark, path)
        logistic = LogisticClassifier(
            np.array(payload["weights"]), payload["intercept"]
        )
        return cls(
            FeatureEncoder(**payload["encoder"]), logistic, payload["last_trained_id"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {
            "encoder": asdict(self.encoder),
            "weights": self.logistic.weights.tolist(),
            "intercept": self.logistic.intercept,
            "last_trained_id": self.last_trained_id,
        }
        files.write_json(spark, path, payload)

    def score(self, cleaned_df: DataFrame) -> DataFrame:
        """Return the positive-class ``probability`` and ``prediction`` for cleaned batch or streaming records."""
        points = self.encoder.encode(cleaned_df, "row_id")
        return _with_prediction(
            points.rows, "probability", self.logistic.probability(points), 0.5
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the weight of each ``feature``, plus the intercept."""
        feature_weights = [
            *zip(self.encoder.features, self.logistic.weights),
            ("intercept", self.logistic.intercept),
        ]
        return create_literal_df(
            spark, feature_weights, columns(feature=STRING, weight=DOUBLE)
        )


@dataclass(frozen=True)
class TrainingData:
    """A train/test split with the training set encoded as ``points``. Vocabularies use only the training set."""

    split: TrainTestSplit
    encoder: FeatureEncoder
    points: Points

    def fit_logistic(self) -> FraudModel:
        """Fit the logistic model to convergence."""
        return FraudModel(
            self.encoder,
            LogisticClassifier.fit(self.points, LOGISTIC_COST),
            self.split.last_trained_id,
        )

    def logistic_predictions(self) -> DataFrame:
        """Fit the logistic model and return its ``probability`` and ``prediction`` for each test record."""
        return self.fit_logistic().score(self.split.test)

    def svm_predictions(self, seed: int) -> DataFrame:
        """Fit the SVM and return its ``margin`` and ``prediction`` for each test record."""
        svm = KernelSvm.fit(self.points, self.split.train_rows, SVM_COST, seed)
        test_points = self.encoder.encode(self.split.test, "row_id")
        return _with_prediction(
            test_points.rows, "margin", svm.margin(test_points), 0.0
        )

    def tree_predictions(self, seed: int) -> DataFrame:
        """Fit a fully grown Gini tree and return each test record's ``prediction`` and its leaf's positive rate."""
        estimator = DecisionTreeClassifier(
            impurity="gini", maxDepth=TREE_DEPTH, maxBins=TREE_BINS, seed=seed
        )
        tree = estimator.fit(_to_ml_vectors(self.points))
        scored_df = tree.transform(
            _to_ml_vectors(self.encoder.encode(self.split.test, "row_id"))
        )
        return _with_prediction(
            scored_df, "score", vector_to_array("probability")[1], 0.5
        )

    def confusion_by_model(self, seed: int) -> DataFrame:
        """Train all three classifiers and return test set confusion counts per ``model``."""
        predictors = {
            "logistic": self.logistic_predictions,
            "svm": partial(self.svm_predictions, seed),
            "tree": partial(self.tree_predictions, seed),
        }

        def fit_and_predict(model_name: str) -> DataFrame:
            return predictors[model_name]().select(
                F.lit(model_name).alias("model"), "label", "prediction"
            )

        prediction_dfs = run_concurrently(
            self.points.rows.sparkSession, fit_and_predict, list(predictors)
        )
        return metrics.confusion_counts(
            reduce(DataFrame.unionByName, prediction_dfs), by=["model"]
        )


@contextmanager
def training(records: DataFrame) -> Iterator[TrainingData]:
    """Split and encode activity records, caching the training set for the duration of the context."""
    data_split = split(records)
    encoder = FeatureEncoder(
        dict.fromkeys(NUMERIC_FEATURES, IDENTITY_RANGE),
        collect_vocabularies(data_split.train, list(CATEGORY_INDEX_COLUMNS)),
    )
    with encoder.encode(data_split.train, "row_id").cached(also=["label"]) as points:
        yield TrainingData(data_split, encoder, points)


def _to_ml_vectors(points: Points) -> DataFrame:
    """Convert to Spark ML input, with class and feature counts in the metadata to avoid extra passes to infer them."""
    return points.rows.select(
        "row_id",
        F.col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
        points.vector().alias(
            "features", metadata={"ml_attr": {"num_attrs": points.width}}
        ),
    )


def _with_prediction(
    df: DataFrame, score_col: str, score_expr: Column, threshold: float
) -> DataFrame:
    scored_df = df.select("row_id", "label", score_expr.alias(score_col))
    return scored_df.withColumn(
        "prediction", (F.col(score_col) > threshold).cast("int")
    )
