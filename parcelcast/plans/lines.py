"""Jobs over the landed line stream read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.text import is_blank
from parcelcast.operators import lines
from parcelcast.plans.inputs import event_lines
from parcelcast.sources.tables import read_events_json
from parcelcast.sources.zones import new_run_dir


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity flag and decoded fields of every landed line."""
    return lines.parse_event_lines(event_lines(spark, data_dir))


def event_line_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, invalid, incomplete, extended and repeated lines per landing file."""
    return lines.event_line_quality_by_file(event_lines(spark, data_dir))


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON keys of valid lines and the kinds of their values."""
    return lines.json_field_inventory(event_lines(spark, data_dir))


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines read as JSON with names and types inferred from the data.

    The non-blank lines are written out as a JSON-lines raw file and read
    back without a schema, as a schema-on-read cleaning step would; inference
    costs one extra pass over the file.  Lines that do not parse keep their
    text in _corrupt_record.
    """
    raw_dir = new_run_dir(spark, "infer_raw_schema")
    event_lines(spark, data_dir).where(~is_blank(F.col("line"))).select("line").write.text(raw_dir)
    return read_events_json(spark, raw_dir, schema=None)
