"""Keeping costly steps from being computed several times."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.sources.zones import new_run_dir


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, whose columns later filters read instead of computing them again.

    Spark moves a filter below the projection that derives its columns, and repeats there
    every expression behind them, once per use.  It moves none below a generator.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write a table to a fresh folder under the shared checkpoint folder and
    read it back: later passes scan Parquet instead of recomputing `df`."""
    path = os.path.join(new_run_dir(df.sparkSession, "materialized"), label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
