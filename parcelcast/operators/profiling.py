"""Profiling of a zone: shape, per-column presence, summaries and frequencies.

Every profile scans the table once for all columns together (one wide
aggregate, or one unpivot followed by one grouped aggregate), never one job
per column, and nothing but the small result reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from parcelcast.functions.timeparse import utc_text
from parcelcast.operators.quantiles import exact_quantiles
from parcelcast.operators.stages import materialize
from parcelcast.operators.totals import running_totals

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_FLOATING = (T.FloatType, T.DoubleType)
QUARTILES = (0.25, 0.5, 0.75)


def _present(df: DataFrame, name: str) -> Column:
    """Value is neither NULL nor (for floating columns) NaN."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _clean_number(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into NULL."""
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c)


def _name_frame(df: DataFrame, names: Sequence[str], col: str = "column") -> DataFrame:
    """A small frame listing column names (schema metadata, not data)."""
    return df.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], f"{col} string, _ord int")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def column_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, SQL type name and present-value count."""
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("name"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.count_if(_present(df, f.name)).alias("n_present"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(F.array(*entries).alias("_c")).select(F.inline("_c"))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows whose value is NULL or NaN."""
    entries = [
        F.struct(F.lit(f.name).alias("column"), F.count_if(~_present(df, f.name)).alias("n_missing"))
        for f in df.schema.fields
    ]
    return df.agg(F.array(*entries).alias("_c")).select(F.inline("_c"))


def _numeric_summary(df: DataFrame, cols: Sequence[str], materialize_input: bool = True) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max per column; NaN as NULL.

    The numeric columns are written once; one aggregation over their
    unpivoted values gives every statistic, and the quantile step reads the
    written table instead of recomputing the input.
    """
    schema = "column string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    cleaned = df.select(*[_clean_number(df, c).alias(c) for c in cols])
    if materialize_input:
        cleaned = materialize(cleaned, "numeric_columns")
    long = cleaned.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("x")) for c in cols]))
    )
    qs = exact_quantiles(
        long, "x", QUARTILES, keys=["column"], names=["p25", "p50", "p75"],
        aggregates={"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max},
        materialize_input=False,
    )
    names = _name_frame(df, cols)
    return (
        names.join(qs, "column", "left")
        .orderBy("_ord")
        .select(
            "column",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
            "mean",
            F.when(F.col("n") >= 2, F.col("std")).alias("std"),
            "min", "p25", "p50", "p75", "max",
        )
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column."""
    return _numeric_summary(df, cols)


def _as_text(df: DataFrame, name: str) -> Column:
    """A value written as text: booleans true/false, dates YYYY-MM-DD,
    timestamps YYYY-MM-DD HH:MM:SS[.ffffff] in UTC."""
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, T.TimestampType):
        return utc_text(c)
    return c.cast("string")


def describe_all(df: DataFrame) -> DataFrame:
    """Summary of every column: numeric statistics for numbers; distinct
    count, most frequent value (ties to the smallest) and its frequency for
    everything else."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    other = [f.name for f in df.schema.fields if f.name not in numeric]
    # Both halves read the table written once here, not the plan behind it.
    df = materialize(df, "profiled_table")
    num = _numeric_summary(df, numeric, materialize_input=False).select(
        "column", "count", F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"), "mean", "std", "min", "p25", "p50", "p75", "max",
    )
    parts = [num]
    if other:
        long = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column"), _as_text(df, c).alias("value")) for c in other]))
        )
        counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        present = counts.where(F.col("value").isNotNull())
        summary = present.groupBy("column").agg(
            F.sum("n").alias("count"),
            F.count(F.lit(1)).alias("unique"),
            F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("top"),
            F.max("n").alias("freq"),
        )
        names = _name_frame(df, other)
        cat = names.join(summary, "column", "left").select(
            "column",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            "top", "freq",
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
        )
        parts.append(cat)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = _name_frame(df, df.columns)
    return out.join(F.broadcast(order), "column").orderBy("_ord").drop("_ord")


def describe_rescaled(df: DataFrame, col: str = "delivery_days", divisor: float = 1440.0) -> DataFrame:
    """Summary statistics of one column divided by a constant."""
    scaled = df.select((F.col(col) / F.lit(divisor)).alias("x"))
    return _numeric_summary(scaled, ["x"]).drop("column")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of each column as text, NULL included."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]))
    )
    return long.distinct()


def encoding_pairs(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Distinct (feature, category, code) for each (feature, category column, code column)."""
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(cat).alias("category"), F.col(code).cast("int").alias("code"))
                    for f, cat, code in pairs
                ]
            )
        )
    )
    return long.distinct()


def ranked_value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequencies of non-NULL values, most frequent first, ties by value; rank 1, 2, 3..."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    placed = counts.withColumns({"_place": F.struct(-F.col("n"), "value"), "_one": F.lit(1)})
    return running_totals(placed, [], order="_place", n="_one").select("value", "n", F.col("upto").cast("int").alias("rank"))


def value_distribution(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each exact non-NULL value, in value order (a distributed sort)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("value")
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first n rows in a repeatable order, with their rank 1..n."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
