"""Storage zones (processed, analytics, model) and the job work folder.

Zones are unpartitioned Parquet tables, replaced as a whole.  Job outputs live under the shared
folder the cluster names in spark.checkpoint.dir, so every executor can
reach them and lineage can be cut by writing and re-reading a table.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelcast.sources.versions import latest_version, new_data_folder, publish_version

log = logging.getLogger(__name__)

ZONES = ("raw", "processed", "analytics", "model")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    A cluster must name one: outputs written there are read back by other
    tasks and jobs.  Only a local-mode session without the setting (a laptop
    run or a test) gets a fresh temporary folder, registered as its
    checkpoint folder.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage (HDFS, S3, ...)")
    local = tempfile.mkdtemp(prefix="parcelcast-")
    log.warning("spark.checkpoint.dir is unset; using %s for this session", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job's outputs."""
    return os.path.join(shared_root(spark), "parcelcast-runs", job, uuid.uuid4().hex)


def zone_path(root: str, zone: str) -> str:
    if zone not in ZONES:
        raise ValueError(f"unknown zone {zone!r}; expected one of {ZONES}")
    return os.path.join(root, zone)


def write_zone(df: DataFrame, root: str, zone: str) -> str:
    """Replace a whole zone with unpartitioned Parquet and return the path of its data.

    Until all rows are written, and if that fails, readers get the old zone; `df` may
    itself read it.
    """
    folder = zone_path(root, zone)
    name, path = new_data_folder(folder)
    df.write.parquet(path)
    publish_version(df.sparkSession, folder, {"data": name})
    return path


def read_zone(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """Parquet scan of a zone on any Hadoop-compatible file system."""
    folder = zone_path(root, zone)
    version = latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no zone was written to {folder}")
    return spark.read.parquet(os.path.join(folder, version["data"]))

