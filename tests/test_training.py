"""Model fitting, metrics, selection and persistence."""

import json
import os
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from parcelcast.config import MODEL_FEATURES, TARGET, ModelParams
from parcelcast.operators import training as tr
from parcelcast.plans.inputs import labeled_events
from parcelcast.sources.models import write_metrics


def _split(spark, sf_small):
    m = tr.holdout_split(tr.model_input_matrix(labeled_events(spark, sf_small)))
    return m.where("split = 'train'"), m.where("split = 'test'")


def test_linear_fit_matches_least_squares(spark, sf_small):
    train, test = _split(spark, sf_small)
    model = tr.fit_linear(train)
    tp = train.select(*MODEL_FEATURES, TARGET).toPandas()
    X = np.column_stack([np.ones(len(tp)), tp[list(MODEL_FEATURES)].to_numpy()])
    # Solve on standardized columns for conditioning, then map back.
    scale = np.where(X.std(axis=0) > 0, X.std(axis=0), 1.0)
    scale[0] = 1.0
    beta = np.linalg.lstsq(X / scale, tp[TARGET].to_numpy(), rcond=None)[0] / scale
    pred = tr.predict(model, test).select(*MODEL_FEATURES, "prediction").toPandas()
    Xt = np.column_stack([np.ones(len(pred)), pred[list(MODEL_FEATURES)].to_numpy()])
    assert np.allclose(pred["prediction"].to_numpy(), Xt @ beta, rtol=1e-6, atol=1e-6)
    coefs = dict(tr.linear_coefficients(model))
    assert abs(coefs["distance_proxy"] - beta[2]) <= 1e-6 * abs(beta[2])


def test_metrics_and_constant_label(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0)], "y double, p double")
    r = tr.regression_metrics(df, "y", "p").first()
    e = np.array([0.5, 0.0, -1.0])
    assert abs(r.mae - np.abs(e).mean()) < 1e-12 and abs(r.rmse - np.sqrt((e**2).mean())) < 1e-12
    assert abs(r.r2 - (1 - (e**2).sum() / 2.0)) < 1e-12
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert tr.regression_metrics(const, "y", "p").first().r2 == 1.0
    off = spark.createDataFrame([(2.0, 2.5), (2.0, 2.0)], "y double, p double")
    assert tr.regression_metrics(off, "y", "p").first().r2 == 0.0


def test_selection_ties_go_to_earlier_position(spark):
    board = spark.createDataFrame(
        [("linear_regression", 1, 1.0), ("decision_tree", 2, 0.5), ("random_forest", 3, 0.5)],
        "model string, position int, mae double",
    )
    picked = [r.model for r in tr.select_best(board).where("selected").collect()]
    assert picked == ["decision_tree"]
    doc = tr.metrics_document(board.withColumn("rmse", F.col("mae")).withColumn("r2", F.lit(1.0))).first()
    assert set(doc.MAE) == {"linear_regression", "decision_tree", "random_forest"}


def test_compare_and_round_trip(spark, sf_small, scratch):
    train, test = _split(spark, sf_small)
    params = ModelParams(forest_trees=3, forest_max_depth=4, max_bins=64)
    models = {name: tr.fit_candidate(train, name, params) for name in params.candidates}
    board = tr.compare_models(models, train.count(), test).collect()
    assert [r.position for r in sorted(board, key=lambda r: r.position)] == [1, 2, 3]
    assert sum(r.selected for r in board) == 1
    assert len({r.n_test for r in board}) == 1
    path = os.path.join(scratch, "model")
    models["decision_tree"].write().save(path)
    loaded = type(models["decision_tree"]).load(path)
    a = tr.predict(models["decision_tree"], test, "a")
    both = tr.predict(loaded, a, "b")
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_metrics_agree_with_regression_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    rows = [(float(i), float(i) + ((i * 7919) % 13 - 6) / 10.0) for i in range(500)]
    df = spark.createDataFrame(rows, "y double, p double")
    ours = tr.regression_metrics(df, "y", "p").first()
    for metric in ("mae", "rmse", "r2"):
        theirs = RegressionEvaluator(labelCol="y", predictionCol="p", metricName=metric).evaluate(df)
        assert abs(getattr(ours, metric) - theirs) <= 1e-9 * max(1.0, abs(theirs)), metric


def test_written_metrics_hold_every_model_by_metric(spark, scratch):
    board = spark.createDataFrame(
        [("linear_regression", 0.25, 0.5, 0.75), ("decision_tree", 2.0, 3.0, -1.5)], "model string, mae double, rmse double, r2 double")
    folder = write_metrics(board, os.path.join(scratch, "metrics"))
    lines = [line for part in Path(folder).glob("part-*") for line in part.read_text().splitlines()]
    assert [json.loads(line) for line in lines] == [{
        "MAE": {"linear_regression": 0.25, "decision_tree": 2.0},
        "RMSE": {"linear_regression": 0.5, "decision_tree": 3.0},
        "R2": {"linear_regression": 0.75, "decision_tree": -1.5},
    }]


def _steps(spark):
    """512 rows whose label has one value for each combination of the first seven inputs."""
    rows = [(*[float(i >> b & 1) for b in range(7)], float(i % 3), float(sum((i >> b & 1) * 3**b for b in range(7)))) for i in range(512)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in (*MODEL_FEATURES, TARGET)))


def test_tree_splits_on_the_largest_steps_down_to_its_depth(spark):
    """Six levels tell the six largest steps apart, so a leaf predicts the mean over the smallest one."""
    df = _steps(spark)
    model = tr.fit_tree(df)
    tree = model.stages[-1]
    assert (tree.depth, tree.numNodes) == (6, 127)
    smallest = F.col(MODEL_FEATURES[0])
    wrong = tr.predict(model, df).where(F.abs(F.col("prediction") - (F.col(TARGET) - smallest + 0.5)) > 1e-9)
    assert wrong.count() == 0


def test_forest_predicts_the_mean_of_its_trees(spark):
    params = ModelParams(forest_trees=5)
    df = _steps(spark)
    model = tr.fit_forest(df, params)
    forest = model.stages[-1]
    assert forest.getNumTrees == 5 and max(t.depth for t in forest.trees) <= params.forest_max_depth
    assert len({t.toDebugString.split("\n", 1)[1] for t in forest.trees}) > 1  # each has a sample of its own
    rows = model.stages[0].transform(df).limit(20).collect()
    for row in rows:
        mean = np.mean([t.predict(row["features"]) for t in forest.trees])
        assert abs(forest.predict(row["features"]) - mean) < 1e-9


def test_a_row_gets_its_label_once_before_incomplete_rows_are_dropped(spark, sf_small):
    matrix = tr.model_input_matrix(labeled_events(spark, sf_small))
    plan = matrix._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 1
