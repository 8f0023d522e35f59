"""Shards of equal row counts along a Hilbert curve.

Each row's size, language and source are quantised to a cell of a grid, and rows are
sorted by the cell's place on a Hilbert curve.  Neighbours on the curve are neighbours in
every dimension, so each file of the sorted table covers narrow ranges of all three, and
Parquet's file statistics let readers skip the others.  A shard is one run of the order
and has a folder of its own, so reading one shard opens only its files.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.sources.zones import new_run_dir

#: Bits of each dimension's cell number.
BITS = 6
# monotonically_increasing_id() numbers rows as task number << 33 + place in the task.
_PLACE_BITS = 33


def hilbert_index(coordinates: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """The place on a Hilbert curve of cells given by one integer array per dimension,
    each below 2 ** bits."""
    x = [np.asarray(c, dtype=np.int64).copy() for c in coordinates]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    out = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            out = (out << 1) | (((axis ^ turn) >> level) & 1)
    return out


def _curve_place(size: pa.Array, language: pa.Array, source: pa.Array) -> pa.Array:
    return pa.array(hilbert_index([c.to_numpy(zero_copy_only=False) for c in (size, language, source)]))


def row_size(text: str | Column) -> Column:
    """UTF-8 bytes of a text (none for NULL) and 8 for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", source_col: str = "source",
) -> None:
    """Write all rows and columns of `docs` to a new folder in curve order, cut into
    shards whose row counts differ by one at most.

    Sizes are quantised on a log scale, languages and sources by checksum; NULL is a
    value like others.  Equal texts in a cell lie side by side.  The columns
    `row_bytes`, `shard` and `slot` (place in the shard, from 0) are added, and
    replaced if they exist.
    """
    cells = 1 << BITS
    code = lambda c: F.crc32(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary")) % cells
    place = F.arrow_udf(_curve_place, "long")(
        F.least(F.lit(cells - 1), F.floor(3 * F.log2(F.col("row_bytes")) - 9)).cast("long"), code(language_col), code(source_col))
    order = ["_curve", "_same", id_col]
    # Shard bounds are known only once all rows are in order and counted.
    ordered = os.path.join(new_run_dir(docs.sparkSession, "curve-order"), "rows")
    (
        docs.withColumn("row_bytes", row_size(text_col))
        .withColumn("_curve", place).withColumn("_same", F.xxhash64(text_col))
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("_curve", "_same")
        .withColumn("_place", F.monotonically_increasing_id())
        .write.parquet(ordered)
    )
    rows = docs.sparkSession.read.parquet(ordered)
    task = F.shiftrightunsigned("_place", _PLACE_BITS)
    tasks = rows.groupBy(task.alias("_task")).agg(F.count("*").alias("n"))
    total = tasks.agg(F.sum("n")).first()[0] or 0
    # One row per task that wrote rows.
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tasks.select("_task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    rank = F.col("_offset") + F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    least, larger = divmod(total, n_shards)
    split = larger * (least + 1)
    shard = F.when(F.col("_rank") < split, F.floor(F.col("_rank") / (least + 1))).otherwise(
        larger + F.floor((F.col("_rank") - split) / max(least, 1)))
    first = F.col("shard") * least + F.least("shard", F.lit(larger))
    cut = (
        rows.withColumn("_task", task).join(F.broadcast(offsets), "_task").withColumn("_rank", rank)
        .withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_rank") - first).cast("long"))
        .drop("_task", "_offset", "_rank", "_place").sortWithinPartitions("shard", "slot")
    )
    # Without rows there would be no shard folder, and so no file with the columns.
    (cut.write.partitionBy("shard") if total else cut.write).parquet(os.path.join(folder, "rows"))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The written rows.  Filters on `shard` open only the files of these shards, and
    filters on other columns skip files."""
    return spark.read.parquet(os.path.join(folder, "rows"))
