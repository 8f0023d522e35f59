"""Reading the input tables and JSON event files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from parcelcast.sources.schemas import EVENT_SCHEMA
from parcelcast.sources.versions import appended_folders
from parcelcast.sources.zones import new_run_dir


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table named `name` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan of one input table; filters and projections push down."""
    return spark.read.parquet(table_path(data_dir, name))


def read_events_json(spark: SparkSession, uri: str, schema: T.StructType | None = EVENT_SCHEMA) -> DataFrame:
    """Scan JSON-lines event files.

    With the declared schema (the default) the scan needs no inference pass,
    unknown fields are ignored and absent fields are NULL.  schema=None infers
    names and types from the data, which costs an extra full pass.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(uri)


RAW_ZONE_SCHEMA = "line_id bigint, file_name string, line_no int, landed_at timestamp, raw string"


def read_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The raw zone that the landing job writes; `raw` is each event's text as sent.

    Its JSON lines are read in splits, so files may have any size."""
    return spark.read.schema(RAW_ZONE_SCHEMA).json(appended_folders(spark, folder))


def read_landed_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The raw zone shaped like a landed-line table, which the cleaning and reporting jobs
    over landed lines read."""
    return read_raw_zone(spark, folder).withColumnRenamed("raw", "line")


def split_lines(files: DataFrame) -> DataFrame:
    """Lines of text files (column `value`), with the file's split that each comes from.

    A carriage return before a newline is not part of the line.  line_id is NULL: a line is
    identified by file_name and the line_no that number_lines adds."""
    return files.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """The result of split_lines with line_no, each line's number in its file, from 1.

    Spark reads a file's splits in different tasks.  The lines are stored with their order
    in the task; lines per split, added up per file, then tell where each split starts.
    Without storing them, a second scan could split the files elsewhere."""
    path = os.path.join(new_run_dir(lines.sparkSession, "numbered-lines"), "lines")
    lines.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = lines.sparkSession.read.parquet(path)
    splits = stored.groupBy("file_name", "split_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    number = F.col("_row") - F.col("_first") + F.col("_before") + 1
    return stored.join(starts, ["file_name", "split_start"]).select("line_id", "file_name", number.cast("int").alias("line_no"), "landed_at", "line")


def read_jsonl_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of landed JSON-lines files, of any size, as landed lines numbered within
    their file."""
    return number_lines(split_lines(spark.read.text(folder, lineSep="\n")))
