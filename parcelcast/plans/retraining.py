"""Weekly retraining, and how the models it put into service did."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.config import MODEL_FEATURES, TARGET
from parcelcast.functions.timeparse import utc_week
from parcelcast.operators.cleaning import clean_events
from parcelcast.operators.features import build_training_features
from parcelcast.operators.followup import next_event
from parcelcast.operators.labels import build_labeled_dataset
from parcelcast.operators.least_squares import LinearFit, grouped_moments
from parcelcast.operators.scoring import request_features, validate_requests
from parcelcast.operators.stages import computed_once
from parcelcast.operators.training import model_input_matrix
from parcelcast.plans.inputs import labeled_events, raw_events, score_requests
from parcelcast.sources.zones import new_run_dir

RESULT_SCHEMA = "week date, n_train long, n_test long, challenger_mae double, champion_mae double, promoted boolean"
MODEL_SCHEMA = "week date, mean_label double, features array<string>, means array<double>, coefficients array<double>"


def rows_by_landing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input rows with the week (its Monday, UTC) in which each event landed."""
    events = clean_events(raw_events(spark, data_dir), keep=("event_id", "landed_at"))
    rows = model_input_matrix(build_labeled_dataset(build_training_features(events)), keep=("landed_at",))
    return rows.withColumn("week", utc_week("landed_at")).drop("landed_at")


def save_weekly_model(spark: SparkSession, folder: str, week: dt.date, fit: LinearFit) -> None:
    """Add the model promoted in a week to a folder of such models."""
    row = (week, fit.mean_label, list(fit.features), list(fit.means), list(fit.coefficients))
    spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def load_weekly_models(spark: SparkSession, folder: str) -> dict[dt.date, LinearFit]:
    """The promoted models by week."""
    rows = spark.read.schema(MODEL_SCHEMA).parquet(folder).orderBy("week").collect()  # one per week at most
    return {r["week"]: LinearFit(tuple(r["features"]), r["mean_label"], tuple(r["means"]), tuple(r["coefficients"])) for r in rows}


def retrain_by_week(rows: DataFrame, folder: str) -> Iterator[tuple]:
    """Retrain on `rows` (model inputs, label and week) week by week; see retrain_weekly.

    The rows are written once, by week.  One pass gives every week's sums, and each
    week's rows are then read once to test the models of earlier weeks on them."""
    spark = rows.sparkSession
    stored = os.path.join(folder, "rows")
    rows.write.partitionBy("week").parquet(stored)
    rows = spark.read.schema(rows.schema).parquet(stored)
    seen, champion = None, None
    for week, moments in grouped_moments(rows, "week").items():
        if seen is not None:
            challenger = seen.fit()
            error = lambda fit: F.avg(F.abs(fit.prediction() - F.col(TARGET))) if fit else F.lit(None).cast("double")
            new, old = rows.where(F.col("week") == F.lit(week)).agg(error(challenger), error(champion)).first()
            promoted = old is None or new < old
            if promoted:
                champion = challenger
                save_weekly_model(spark, os.path.join(folder, "models"), week, challenger)
            yield week, seen.n, moments.n, new, old, promoted
        seen = moments if seen is None else seen.merge(moments)


def retrain_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the linear model every week on all rows landed before, and put it into service
    if it predicts the week's rows better than the model in service.

    One row per tested week; the first week with rows only trains.  Every promoted model
    is saved with its week."""
    results = list(retrain_by_week(rows_by_landing_week(spark, data_dir), new_run_dir(spark, "retrain_weekly")))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def check_past_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the model in service predicted for each valid request, and the delivery days of
    the order's next shipment.

    In service is the latest model promoted in a week before the request's own."""
    folder = new_run_dir(spark, "check_past_predictions")
    list(retrain_by_week(rows_by_landing_week(spark, data_dir), folder))
    models = load_weekly_models(spark, os.path.join(folder, "models"))
    requests = validate_requests(score_requests(spark, data_dir)).where(F.col("reject_reason").isNull())
    rows = requests.select("request_id", "order_id", "received_at", *[c.alias(n) for n, c in request_features(requests).items()])
    shipped = computed_once(labeled_events(spark, data_dir).select("order_id", "event_ts", "event_id", TARGET)).where(F.col(TARGET).isNotNull())
    followed = next_event(rows, shipped, "order_id", "received_at", "event_ts", "event_id", F.col(TARGET))
    return predict_in_service(followed, models).select(
        "request_id", "model_week", "predicted", F.col("next.id").alias("event_id"), F.col("next.value").alias("actual"),
        (F.col("predicted") - F.col("next.value")).alias("error"))


def predict_in_service(rows: DataFrame, models: dict[dt.date, LinearFit]) -> DataFrame:
    """`rows` (model inputs and received_at) with model_week and predicted, by the latest of
    the weekly models from before the row's week; NULL where there is none."""
    weeks = F.array(*[F.lit(week) for week in models]).cast("array<date>")
    asked = rows.withColumn("_week", utc_week("received_at")).withColumn("_weeks", weeks)
    dated = asked.withColumn("model_week", F.array_max(F.filter("_weeks", lambda week: week < F.col("_week")))).drop("_week", "_weeks")
    # One row per promoted model, at most one a week.
    table = rows.sparkSession.createDataFrame([(w, m.mean_label, list(m.means), list(m.coefficients)) for w, m in models.items()],
                                              "model_week date, _mean double, _means array<double>, _coefficients array<double>")
    predicted = F.col("_mean")
    for i, feature in enumerate(MODEL_FEATURES):
        predicted = predicted + F.col("_coefficients")[i] * (F.col(feature) - F.col("_means")[i])
    return dated.join(F.broadcast(table), "model_week", "left").withColumn("predicted", predicted).drop("_mean", "_means", "_coefficients")
