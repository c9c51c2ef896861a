"""Model registry: one row per training run, numbered per model type and day.

Its size depends on the number of runs rather than on data volume, so ordinary window functions are safe to use.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from drawsight.functions.clock import (
    elapsed_millis,
    timestamp_ntz_literal,
    format_timestamp,
)
from drawsight.functions.randomness import record_id
from drawsight.sources.catalog import REGISTRY
from drawsight.sources.jdbc import DatabaseTable

# Values stored in the registry for "classification model", "random forest" and "scheduled run".
CLASSIFICATION = "分类模型"
RANDOM_FOREST = "随机森林"
AUTOMATIC_RUN = "自动运行"
NUMBER_SEPARATOR = "||"

# Some databases ignore trailing spaces in string comparisons, so lengths are compared too.
LATEST_MODEL_PER_TYPE_SQL = """
SELECT m.{model_type}, m.{model_record_uuid}, m.{algorithm}, m.{start_time}, m.{model_file_path},
       t.models, t.finished
FROM (
    SELECT {model_type} AS type_name, LENGTH({model_type}) AS type_length, MAX({start_time}) AS newest,
           COUNT(*) AS models, COUNT({end_time}) AS finished
    FROM {registry} GROUP BY {model_type}, LENGTH({model_type})
) t
JOIN {registry} m
  ON m.{model_type} = t.type_name AND LENGTH(m.{model_type}) = t.type_length AND m.{start_time} = t.newest
WHERE NOT EXISTS (
    SELECT 1 FROM {registry} o
    WHERE o.{model_type} = t.type_name AND LENGTH(o.{model_type}) = t.type_length AND o.{start_time} = t.newest
      AND (o.{model_record_uuid} > m.{model_record_uuid}
           OR o.{model_record_uuid} = m.{model_record_uuid}
              AND LENGTH(o.{model_record_uuid}) > LENGTH(m.{model_record_uuid}))
)"""


class NoModelError(LookupError):
    """Raised when the registry has no model available for scoring."""


@dataclass(frozen=True)
class TrainingRun:
    """A completed training run, identified by its model type, start time and path."""

    started: datetime
    ended: datetime
    path: str
    num_trees: int
    max_depth: int
    model_type: str = CLASSIFICATION
    algorithm: str = RANDOM_FOREST
    number_prefix: str = "RandomForest"
    run_type: str = AUTOMATIC_RUN
    user: str = "System"


def get_model_path(model_root: str, start_time: datetime) -> str:
    """Return the model output path for the run that started at ``start_time``."""
    return f"{model_root.rstrip('/')}/{start_time:%Y%m%d%H%M%S}/"


def build_registry_entry(registry_df: DataFrame, run: TrainingRun) -> DataFrame:
    """Build the registry row for ``run``, using the next serial number for its model type and day."""
    start_time = timestamp_ntz_literal(run.started)
    end_time = timestamp_ntz_literal(run.ended)
    run_date = F.lit(run.started.date())
    same_day_df = registry_df.filter(
        (F.col("model_type") == run.model_type) & (F.to_date("start_time") == run_date)
    )
    return same_day_df.agg((F.count("*") + 1).alias("serial")).select(
        record_id(
            "training run", F.lit(run.model_type), start_time, F.lit(run.path)
        ).alias("model_record_uuid"),
        F.lit(run.model_type).alias("model_type"),
        F.lit(run.algorithm).alias("algorithm"),
        F.lit(run.num_trees).alias("num_trees"),
        F.lit(run.max_depth).alias("max_depth"),
        _format_model_number(F.lit(run.number_prefix), run_date, F.col("serial")).alias(
            "modelnumber"
        ),
        F.lit(run.run_type).alias("runtype"),
        F.lit(run.user).alias("runuser"),
        start_time.alias("start_time"),
        end_time.alias("end_time"),
        elapsed_millis(start_time, end_time).cast("int").alias("take_time"),
        F.lit(run.path).alias("model_file_path"),
    )


def get_latest_model(registry_df: DataFrame, model_type: str = CLASSIFICATION) -> Row:
    """Return the latest entry of a type by start time. Raises instead of silently falling back to an older model."""
    candidates_df = registry_df.filter(F.col("model_type") == model_type)
    entry = candidates_df.orderBy(
        F.desc("start_time"), F.desc("model_record_uuid")
    ).first()
    if entry is None:
        raise NoModelError(
            f"No model of type {model_type} is registered; train one first."
        )
    if entry.model_file_path is None:
        raise NoModelError(
            f"The newest run, {entry.model_record_uuid}, saved no model; train again."
        )
    return entry


def query_latest_models(
    spark: SparkSession, registry_table: DatabaseTable
) -> DataFrame:
    """Return the latest model of each type, with total and completed run counts.

    The query is pushed down to the database, which returns one row per type.
    """
    quoted_columns = {
        name: registry_table.database.quote(name) for name in REGISTRY.columns
    }
    result_df = registry_table.database.query(
        spark,
        LATEST_MODEL_PER_TYPE_SQL.format(
            registry=registry_table.name, **quoted_columns
        ),
    )
    return result_df.withColumns(
        {name: F.col(name).cast("bigint") for name in ("models", "finished")}
    )


def renumber_models(registry_df: DataFrame) -> DataFrame:
    """Compute each run's correct ``serial`` and ``new_number``, and flag runs whose stored number differs."""
    daily_window = Window.partitionBy("model_type", "run_date").orderBy(
        "start_time", "model_record_uuid"
    )
    dated_df = registry_df.withColumn("run_date", F.to_date("start_time"))
    numbered_df = dated_df.withColumn("serial", F.row_number().over(daily_window))
    new_number = _format_model_number(
        F.substring_index("modelnumber", NUMBER_SEPARATOR, 1),
        F.col("run_date"),
        F.col("serial"),
    )
    return numbered_df.select(
        "model_record_uuid",
        "model_type",
        "run_date",
        "serial",
        new_number.alias("new_number"),
        (new_number != F.col("modelnumber")).alias("changed"),
    )


def compute_validity_intervals(registry_df: DataFrame) -> DataFrame:
    """Return each entry's ``model_uuid`` and, for a classification model, the interval in which it was the latest."""
    model_type_window = Window.partitionBy("model_type").orderBy(
        "start_time", "model_record_uuid"
    )
    return registry_df.select(
        F.col("model_record_uuid").alias("model_uuid"),
        F.when(
            F.col("model_type") == CLASSIFICATION, format_timestamp(F.col("start_time"))
        ).alias("newest_from"),
        format_timestamp(F.lead("start_time").over(model_type_window)).alias(
            "newest_until"
        ),
    )


def _format_model_number(prefix: Column, run_date: Column, serial: Column) -> Column:
    return F.format_string(
        f"%s{NUMBER_SEPARATOR}%s%03d",
        prefix,
        F.date_format(run_date, "yyyyMMdd"),
        serial,
    )
