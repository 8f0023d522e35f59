"""Upkeep of the raw zone while landing goes on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.sources.tables import RAW_ZONE_SCHEMA, read_raw_zone
from parcelcast.sources.versions import last_batch, new_data_folder, publish_version


def rebuild_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw zone without repeated lines, in few large files.

    Of lines with equal text the one with the smallest line_id stays, with n_copies, how
    many there were.  Batches that land in the meantime stay as they are and follow the
    rebuilt content; readers see the old zone until all of it is written.  Returns the
    rebuilt rows.
    """
    through = last_batch(spark, folder)
    lines = read_raw_zone(spark, folder)
    first = F.min(F.struct("line_id", "file_name", "line_no", "landed_at")).alias("first")
    # Copies meet by their text; an often repeated one is combined in each task first.
    kept = lines.groupBy("raw").agg(first, F.count(F.lit(1)).alias("n_copies")).select("first.*", "raw", "n_copies")
    name, path = new_data_folder(folder)
    kept.hint("rebalance").write.json(path)
    publish_version(spark, folder, {"data": name, "through": through})
    return spark.read.schema(f"{RAW_ZONE_SCHEMA}, n_copies bigint").json(path)
