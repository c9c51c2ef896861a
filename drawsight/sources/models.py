"""Persistence for fitted Spark ML pipelines."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from drawsight.sources import files

_PIPELINE_DIR_ENTRIES = {"metadata", "stages"}


def save_pipeline(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save ``model``, overwriting any existing one. Raise ``FileExistsError`` if ``model_dir`` has unrelated files."""
    unexpected_entries = set(files.list_names(spark, model_dir)) - _PIPELINE_DIR_ENTRIES
    if unexpected_entries:
        raise FileExistsError(
            f"{model_dir} is not a saved model: it holds {', '.join(sorted(unexpected_entries))}."
        )
    model.write().overwrite().save(model_dir)
