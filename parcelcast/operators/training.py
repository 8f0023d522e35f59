"""Model inputs, holdout split, the three candidate regressors and their comparison.

Training is data-parallel: rows stay on the executors and only aggregated
statistics, chosen splits and fitted trees reach the driver.  All models are MLlib's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelcast.config import MODEL_FEATURES, TARGET, ModelParams, SplitParams
from parcelcast.functions.labels import keyed_uniform
from parcelcast.operators.forest import grow, mllib_model
from parcelcast.operators.stages import computed_once

FEATURES_COL = "features"


def model_input_columns(df: DataFrame) -> dict:
    """The eight inputs and the label as doubles (booleans as 1/0)."""
    return {c: F.col(c).cast("double") for c in (*MODEL_FEATURES, TARGET) if c in df.columns}


def complete_input_condition(cols: Sequence[str] = (*MODEL_FEATURES, TARGET)):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def model_input_matrix(labeled: DataFrame, keep: Sequence[str] = ("event_id",), seen: Observation | None = None) -> DataFrame:
    """Rows whose eight inputs and label are neither NULL nor NaN, as doubles.

    No scaling or one-hot encoding; repeated rows stay repeated.  `seen` takes n_input
    and n_kept, the rows before and after, once the result is computed.
    """
    typed = computed_once(labeled.select(*keep, *[c.alias(n) for n, c in model_input_columns(labeled).items()]))
    if seen is not None:
        typed = typed.observe(seen, F.count(F.lit(1)).alias("n_input"), F.count_if(complete_input_condition()).alias("n_kept"))
    return typed.where(complete_input_condition())


def input_drop_report(labeled: DataFrame) -> DataFrame:
    """One row: n_input, n_kept and n_dropped for the model input matrix."""
    typed = labeled.select(*[c.alias(n) for n, c in model_input_columns(labeled).items()])
    return typed.agg(
        F.count(F.lit(1)).alias("n_input"), F.count_if(complete_input_condition()).alias("n_kept")
    ).withColumn("n_dropped", F.col("n_input") - F.col("n_kept"))


def holdout_split(df: DataFrame, key: str = "event_id", p: SplitParams = SplitParams()) -> DataFrame:
    """Adds split = 'test' with probability test_fraction per key, else 'train'.

    The choice depends on the key alone, so copies share a split and the
    split is the same for any partitioning or cluster size.
    """
    return df.withColumn(
        "split", F.when(keyed_uniform(key, p.salt) < F.lit(p.test_fraction), "test").otherwise("train")
    )


def assembler(features: Sequence[str] = MODEL_FEATURES) -> VectorAssembler:
    # "keep" lets a NaN input through to the model instead of failing the job.
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="keep")


def candidate_estimators(p: ModelParams = ModelParams()) -> dict:
    """The candidates in declaration order: linear, tree, forest."""
    return {
        "linear_regression": LinearRegression(
            featuresCol=FEATURES_COL, labelCol=TARGET, regParam=0.0, elasticNetParam=0.0,
            fitIntercept=True, solver="normal",
        ),
        "decision_tree": DecisionTreeRegressor(
            featuresCol=FEATURES_COL, labelCol=TARGET, maxDepth=p.tree_max_depth, maxBins=p.max_bins,
            seed=p.seed, impurity="variance",
        ),
        "random_forest": RandomForestRegressor(
            featuresCol=FEATURES_COL, labelCol=TARGET, numTrees=p.forest_trees, maxDepth=p.forest_max_depth,
            featureSubsetStrategy="all", maxBins=p.max_bins, seed=p.seed,
            subsamplingRate=1.0, bootstrap=True, impurity="variance",
        ),
    }


def fit_candidate(train: DataFrame, name: str, p: ModelParams = ModelParams()) -> PipelineModel:
    """Fit one candidate on training rows; returns assembler + regressor as one model."""
    asm = assembler()
    estimator = candidate_estimators(p)[name]
    if name == "linear_regression":
        return PipelineModel(stages=[asm, estimator.fit(asm.transform(train))])
    forest = name == "random_forest"
    nodes = grow(
        train, MODEL_FEATURES, TARGET, n_trees=p.forest_trees if forest else 1,
        max_depth=p.forest_max_depth if forest else p.tree_max_depth, max_bins=p.max_bins, seed=p.seed if forest else None)
    # MLlib's own fit of one row gives the model its settings; its nodes are replaced.
    settings = estimator.fit(asm.transform(train.limit(1)))
    return PipelineModel(stages=[asm, mllib_model(settings, nodes, train.sparkSession)])


def fit_linear(train: DataFrame, p: ModelParams = ModelParams()) -> PipelineModel:
    """Least squares with intercept and no penalty."""
    return fit_candidate(train, "linear_regression", p)


def fit_tree(train: DataFrame, p: ModelParams = ModelParams()) -> PipelineModel:
    """Squared-error regression tree of bounded depth."""
    return fit_candidate(train, "decision_tree", p)


def fit_forest(train: DataFrame, p: ModelParams = ModelParams()) -> PipelineModel:
    """Bootstrapped forest, every split considering all features, mean prediction."""
    return fit_candidate(train, "random_forest", p)


def predict(model: PipelineModel, df: DataFrame, output: str = "prediction") -> DataFrame:
    """Rows plus the model's prediction in `output`."""
    out = model.transform(df)
    if output != "prediction":
        out = out.withColumnRenamed("prediction", output)
    return out.drop(FEATURES_COL)


def linear_coefficients(model: PipelineModel, features: Sequence[str] = MODEL_FEATURES) -> list[tuple[str, float]]:
    """(term, coefficient) pairs of a fitted linear model, intercept first."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]


def regression_metric_columns(label: str, prediction: str) -> list:
    """mae, rmse and r2 = 1 - SSE/SST as aggregate expressions.

    For a constant label r2 is 1 when every prediction is exact, else 0.
    """
    e = F.col(prediction) - F.col(label)
    sse = F.sum(e * e)
    sst = F.count(label) * F.var_pop(label)
    r2 = F.when(sst > 0, 1 - sse / sst).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return [F.avg(F.abs(e)), F.sqrt(F.avg(e * e)), r2]


def regression_metrics(df: DataFrame, label: str = TARGET, prediction: str = "prediction") -> DataFrame:
    """One row: mae, rmse, r2."""
    mae, rmse, r2 = regression_metric_columns(label, prediction)
    return df.agg(mae.alias("mae"), rmse.alias("rmse"), r2.alias("r2"))


def compare_models(models: dict, train_count: int, test: DataFrame) -> DataFrame:
    """Leaderboard: one row per fitted model with holdout metrics and the
    selected flag (lowest MAE, ties to the earlier position).

    All predictions are added to the holdout rows in one chain, so the
    metrics of every model come from one aggregation over one scan.
    """
    scored = test
    names = list(models)
    for name in names:
        scored = predict(models[name], scored, f"_pred_{name}")
    entries = []
    for i, name in enumerate(names):
        mae, rmse, r2 = regression_metric_columns(TARGET, f"_pred_{name}")
        entries.append(
            F.struct(
                F.lit(name).alias("model"), F.lit(i + 1).cast("int").alias("position"),
                F.lit(train_count).cast("bigint").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                mae.alias("mae"), rmse.alias("rmse"), r2.alias("r2"),
            )
        )
    board = scored.agg(F.array(*entries).alias("_b")).select(F.inline("_b"))
    return select_best(board)


def select_best(leaderboard: DataFrame) -> DataFrame:
    """Adds selected: true for the lowest MAE, ties to the lower position."""
    # The window runs over the leaderboard: one row per candidate.
    order = Window.orderBy(F.col("mae").asc_nulls_last(), F.col("position").asc())
    return leaderboard.withColumn("selected", F.row_number().over(order) == 1)


def metrics_document(leaderboard: DataFrame) -> DataFrame:
    """One row with MAE, RMSE and R2 maps from model name to metric value."""
    return leaderboard.agg(
        *[
            F.map_from_entries(F.sort_array(F.collect_list(F.struct("model", m)))).alias(name)
            for name, m in (("MAE", "mae"), ("RMSE", "rmse"), ("R2", "r2"))
        ]
    )


def segment_errors(scored: DataFrame, keys: Sequence[str], label: str = TARGET, prediction: str = "prediction") -> DataFrame:
    """Per segment: rows, mae, rmse and mean error (prediction minus label)."""
    e = F.col(prediction) - F.col(label)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("mean_error"),
    )


def one_feature_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares of y on x from aggregates: n, slope, intercept, r2.

    NULL slope, intercept and r2 when x is constant or n is below 2.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    a = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(F.col(x).cast("double"), F.col(y)).alias("cxy"),
        F.var_pop(F.col(x).cast("double")).alias("vx"),
        F.var_pop(F.col(y)).alias("vy"),
        F.avg(F.col(x).cast("double")).alias("mx"),
        F.avg(F.col(y)).alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    return a.select(
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).otherwise(F.lit(1.0))).alias("r2"),
    )
