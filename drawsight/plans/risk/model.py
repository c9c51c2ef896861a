"""Risk model: a Spark ML pipeline with a gender indexer, a min-max scaler and a random forest classifier."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawsight.functions.numbers import finite_or_zero
from drawsight.functions.randomness import KeyedRandom
from drawsight.operators import metrics, vocabulary
from drawsight.operators.encoding import scaled, min_max
from drawsight.plans.risk.levels import LEVELS, has_valid_label
from drawsight.sources.catalog import METRICS
from drawsight.workspace import cached, materialize, run_concurrently

FEATURES = ("age", "gender", *METRICS)
HOLDOUT_FRACTION = 0.3
MAX_BINS = 32

_NUMERIC_FEATURE_COLUMNS = {
    f"_{feature}": feature for feature in FEATURES if feature != "gender"
}


class ForestParams(NamedTuple):
    """Random forest hyperparameters."""

    num_trees: int = 3
    max_depth: int = 4


def is_holdout(seed: int) -> Column:
    """Return whether a row is in the holdout set. For a given seed, this depends only on its ``id``."""
    return KeyedRandom(seed, ["id"]).fraction("held out") < HOLDOUT_FRACTION


def fit(
    labelled_df: DataFrame, seed: int, params: ForestParams = ForestParams()
) -> PipelineModel:
    """Train a model to predict ``label``, using only rows labelled with a valid risk level."""
    return fit_forests(labelled_df, seed, [params])[0]


def fit_forests(
    labelled_df: DataFrame, seed: int, param_grid: Sequence[ForestParams]
) -> list[PipelineModel]:
    """Train one model per parameter set. The gender indexer and scaler are fitted once and shared."""
    label = F.col("label").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(LEVELS)}}
    )
    with cached(
        _add_numeric_features(labelled_df.filter(has_valid_label())).select(
            label, "gender", *_NUMERIC_FEATURE_COLUMNS
        )
    ) as train_df:
        encoder = _fit_encoder(train_df)
        encoded_df = encoder.transform(train_df)

        def fit_forest(params: ForestParams) -> PipelineModel:
            classifier = RandomForestClassifier(
                numTrees=params.num_trees,
                maxDepth=params.max_depth,
                maxBins=MAX_BINS,
                impurity="gini",
                seed=seed,
                predictionCol="level",
                rawPredictionCol="",
                probabilityCol="",
            )
            return PipelineModel([*encoder.stages, classifier.fit(encoded_df)])

        return run_concurrently(labelled_df.sparkSession, fit_forest, param_grid)


def score(
    model: PipelineModel, accounts_df: DataFrame, output_col: str = "level"
) -> DataFrame:
    """Add the predicted level to a batch or streaming DataFrame, keeping rows with unseen genders or null features."""
    return model.transform(_add_numeric_features(accounts_df)).select(
        *accounts_df.columns, F.col("level").cast("int").alias(output_col)
    )


def get_known_genders(model: PipelineModel) -> list[str]:
    """Return the genders seen in training, in descending order of frequency."""
    return list(model.stages[0].labelsArray[0])


def build_feature_table(labelled_df: DataFrame) -> DataFrame:
    """Return each row's features, min-max scaled to [0, 1]. Constant features are set to 0.5.

    Matches the output of the pipeline's preprocessing stages without assembling and unpacking feature vectors.
    """
    counts_df = vocabulary.value_counts(labelled_df, ["gender"])
    # Set the null count to zero so that null ranks after every other value.
    counts_df = counts_df.withColumn(
        "row_count", F.when(F.isnull("value"), 0).otherwise(F.col("row_count"))
    )
    ranks_df = vocabulary.with_frequency_ranks(counts_df).withColumnRenamed(
        "frequency_rank", "slot"
    )
    features_df = _add_numeric_features(
        vocabulary.index_categories(labelled_df, ranks_df, ["gender"])
    )
    features_df = features_df.withColumn("_gender", F.col("gender").cast("double"))
    ranges = features_df.agg(
        *[min_max(F.col(f"_{feature}")) for feature in FEATURES]
    ).first()
    scaled_cols = [
        scaled(f"_{name}", *bounds, constant=0.5).alias(name)
        for name, bounds in zip(FEATURES, ranges)
    ]
    return features_df.select(
        "id", "label", F.col("gender").alias("gender_index"), *scaled_cols
    )


def compare_forests(
    labelled_df: DataFrame, seed: int, param_grid: Sequence[ForestParams]
) -> tuple[DataFrame, PipelineModel]:
    """Return each forest's metrics on a shared holdout set, and the ``best`` model. Ties go to the smaller forest."""
    valid_df = labelled_df.filter(has_valid_label())
    models = fit_forests(valid_df.filter(~is_holdout(seed)), seed, param_grid)
    test_df = valid_df.filter(is_holdout(seed))
    prediction_structs = []
    for index, (params, model) in enumerate(zip(param_grid, models)):
        test_df = score(model, test_df, f"prediction{index}")
        param_cols = [
            F.lit(value).alias(name) for name, value in params._asdict().items()
        ]
        prediction_structs.append(
            F.struct(*param_cols, F.col(f"prediction{index}").alias("prediction"))
        )
    confusion_df = metrics.confusion_counts(
        test_df.select("label", F.inline(F.array(*prediction_structs))),
        by=ForestParams._fields,
    )
    summary_df = materialize(
        metrics.multiclass_summary(confusion_df, LEVELS, by=ForestParams._fields)
    )
    best_params = (
        summary_df.orderBy(F.desc("accuracy_recall_f1"), *ForestParams._fields)
        .select(*ForestParams._fields)
        .first()
    )
    if best_params is None:
        raise ValueError("There are too few labelled accounts to hold any out.")
    comparison_df = summary_df.select(
        *ForestParams._fields,
        F.lit(valid_df.count()).cast("bigint").alias("row_count"),
        F.col("row_count").alias("test_rows"),
        "accuracy",
        "recall_score",
        "accuracy_recall_f1",
        (
            (F.col("num_trees") == best_params.num_trees)
            & (F.col("max_depth") == best_params.max_depth)
        ).alias("best"),
    )
    return comparison_df, models[list(param_grid).index(ForestParams(*best_params))]


def _add_numeric_features(accounts_df: DataFrame) -> DataFrame:
    return accounts_df.withColumns(
        {
            name: finite_or_zero(F.col(feature))
            for name, feature in _NUMERIC_FEATURE_COLUMNS.items()
        }
    )


def _fit_encoder(train_df: DataFrame) -> PipelineModel:
    if not train_df.count():
        raise ValueError("There are no labelled accounts to learn from.")
    stages = [
        StringIndexer(inputCol="gender", outputCol="_gender", handleInvalid="keep"),
        VectorAssembler(
            inputCols=[f"_{feature}" for feature in FEATURES], outputCol="unscaled"
        ),
        MinMaxScaler(inputCol="unscaled", outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(train_df)
