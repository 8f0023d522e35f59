"""Model and metrics persistence."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from parcelcast.operators.training import metrics_document


def save_model(model: PipelineModel, uri: str) -> str:
    """Persist a fitted model to a new folder (an existing folder is an error)."""
    model.write().save(uri)
    return uri


def load_model(uri: str, spark: SparkSession | None = None) -> PipelineModel:
    """Restore a model saved by save_model, optionally into a given session."""
    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(uri)


def write_metrics(leaderboard: DataFrame, uri: str) -> str:
    """Write the metrics document: one JSON object with MAE, RMSE and R2,
    each keyed by model name."""
    metrics_document(leaderboard).coalesce(1).write.json(uri)
    return uri
