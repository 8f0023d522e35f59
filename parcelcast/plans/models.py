"""Training, selection and the model store.

A training run fits the three candidates on the training split, compares
them on the holdout and saves the selected model, the leaderboard, the
metrics document, the split and the input report into one folder of the
store.  The folder is written under a fresh name and then renamed into
place, so readers only ever see complete runs, and a second job asking for
the same model (same input files and settings) loads it instead of
training again.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelcast.config import MODEL_FEATURES, TARGET, LabelParams, ModelParams, SplitParams, TrainingFeatureParams
from parcelcast.operators import training as tr
from parcelcast.operators.cleaning import clean_events, in_range_events
from parcelcast.operators.features import build_training_features
from parcelcast.operators.labels import build_labeled_dataset
from parcelcast.operators.stages import materialize
from parcelcast.plans.inputs import labeled_events, raw_events
from parcelcast.sources import filesystem as fs
from parcelcast.sources.models import load_model, save_model, write_metrics
from parcelcast.sources.tables import table_path
from parcelcast.sources.zones import shared_root

log = logging.getLogger(__name__)

# Layout version of a stored run; a new layout never reuses older runs.
STORE_FORMAT = 4

# Fitted candidates of runs trained in this process, by store folder.
_FITTED: dict[str, dict[str, PipelineModel]] = {}


@dataclass(frozen=True)
class TrainingRun:
    path: str

    @property
    def model_path(self) -> str:
        return os.path.join(self.path, "selected_model")

    def candidate_path(self, name: str) -> str:
        return os.path.join(self.path, "candidates", name)

    def load_candidate(self, name: str, spark: SparkSession | None = None) -> PipelineModel:
        return load_model(self.candidate_path(name), spark)

    @property
    def leaderboard_path(self) -> str:
        return os.path.join(self.path, "leaderboard")

    @property
    def split_path(self) -> str:
        return os.path.join(self.path, "split")

    @property
    def metrics_path(self) -> str:
        return os.path.join(self.path, "metrics_json")

    @property
    def report_path(self) -> str:
        return os.path.join(self.path, "input_report")

    def load_model(self, spark: SparkSession | None = None) -> PipelineModel:
        return load_model(self.model_path, spark)

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.leaderboard_path)

    def split(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.split_path)

    def fitted(self) -> dict[str, PipelineModel] | None:
        return _FITTED.get(self.path)


DOMAINS = ("all", "in_range")


def domain_rows(spark: SparkSession, data_dir: str, domain: str = "all") -> DataFrame:
    """Labelled rows of a training domain: every raw event ('all'), or only
    complete events whose values lie in the sender's documented ranges
    ('in_range')."""
    if domain == "all":
        return labeled_events(spark, data_dir)
    if domain == "in_range":
        return build_labeled_dataset(build_training_features(clean_events(in_range_events(raw_events(spark, data_dir)))))
    raise ValueError(f"domain must be one of {DOMAINS}")


def store_folder(spark: SparkSession, data_dir: str, params: ModelParams, domain: str = "all") -> str:
    """Store location of the model trained with these settings on the events that
    `data_dir` has now: a changed table has another location."""
    ident = "|".join(
        [str(STORE_FORMAT), domain, data_dir, fs.content_version(spark, table_path(data_dir, "shipment_events")), repr(params), repr(SplitParams()), repr(LabelParams()), repr(TrainingFeatureParams())]
    )
    key = hashlib.sha256(ident.encode()).hexdigest()[:20]
    return os.path.join(shared_root(spark), "parcelcast-models", key)


def training_rows(split: DataFrame) -> DataFrame:
    """The training rows of a split, kept in memory or on disk until unpersisted.

    Training passes over these narrow rows hundreds of times, so one shuffle that
    deals them evenly to all cores pays off at every size."""
    train = split.where(F.col("split") == "train").select(*MODEL_FEATURES, TARGET)
    train = train.repartition(max(train.rdd.getNumPartitions(), split.sparkSession.sparkContext.defaultParallelism))
    return train.persist(StorageLevel.MEMORY_AND_DISK)


def train_and_select(spark: SparkSession, labeled: DataFrame, out_dir: str, params: ModelParams = ModelParams()) -> TrainingRun:
    """Fit every candidate on the training split, compare them on the holdout
    and save the selected model (fitted on training rows only)."""
    run = TrainingRun(out_dir)
    seen = Observation()
    matrix = tr.model_input_matrix(labeled, keep=("event_id", "carrier", "weight_bucket", "event_date"), seen=seen)
    # Writing the split cuts the lineage back to the raw zone and gives every
    # later job (and a restarted one) exactly the same rows.
    tr.holdout_split(matrix).write.parquet(run.split_path)
    split = spark.read.parquet(run.split_path)
    n_input, n_kept = seen.get["n_input"], seen.get["n_kept"]
    log.info("model inputs: %d rows, %d kept, %d dropped for missing values", n_input, n_kept, n_input - n_kept)
    report = spark.createDataFrame([(n_input, n_kept, n_input - n_kept)], "n_input long, n_kept long, n_dropped long")
    report.coalesce(1).write.parquet(run.report_path)

    train = training_rows(split)
    n_train = train.count()
    try:
        models = {name: tr.fit_candidate(train, name, params) for name in params.candidates}
        test = split.where(F.col("split") == "test")
        board = tr.compare_models(models, n_train, test)
        rows = board.collect()  # one row per candidate
    finally:
        train.unpersist()
    selected = next(row.model for row in rows if row.selected)
    save_model(models[selected], run.model_path)
    for name, model in models.items():
        save_model(model, run.candidate_path(name))
    board_df = spark.createDataFrame(rows, board.schema)
    write_metrics(board_df, run.metrics_path)
    board_df.coalesce(1).write.parquet(run.leaderboard_path)
    _FITTED[out_dir] = models
    return run


def train_into_store(
    spark: SparkSession, data_dir: str, params: ModelParams = ModelParams(), domain: str = "all"
) -> TrainingRun:
    """Train a new run for this input now, and publish it as the stored run
    when none is published yet (a published run is never replaced)."""
    folder = store_folder(spark, data_dir, params, domain)  # before the table is read
    final = os.path.join(folder, "current")
    attempt = os.path.join(folder, "attempts", uuid.uuid4().hex)
    run = train_and_select(spark, domain_rows(spark, data_dir, domain), attempt, params)
    if fs.rename(spark, attempt, final):
        _FITTED[final] = _FITTED.pop(attempt)
        return TrainingRun(final)
    # Another run was published first; this one stays readable in its own folder.
    return run


def selected_model_run(
    spark: SparkSession, data_dir: str, params: ModelParams = ModelParams(), domain: str = "all"
) -> TrainingRun:
    """The published training run for this input, training it when absent."""
    final = os.path.join(store_folder(spark, data_dir, params, domain), "current")
    if fs.exists(spark, os.path.join(final, "leaderboard", "_SUCCESS")):
        return TrainingRun(final)
    return train_into_store(spark, data_dir, params, domain)


def candidate_model(
    spark: SparkSession, data_dir: str, name: str, params: ModelParams = ModelParams()
) -> tuple[PipelineModel, DataFrame]:
    """One candidate, selected or not, and the split that it was fitted on.

    It comes from the published run; without one, only this candidate is fitted."""
    final = os.path.join(store_folder(spark, data_dir, params), "current")
    if fs.exists(spark, os.path.join(final, "leaderboard", "_SUCCESS")):
        run = TrainingRun(final)
        return run.load_candidate(name, spark), run.split(spark)
    split = materialize(tr.holdout_split(tr.model_input_matrix(domain_rows(spark, data_dir))), "split")
    train = training_rows(split)
    try:
        return tr.fit_candidate(train, name, params), split
    finally:
        train.unpersist()
