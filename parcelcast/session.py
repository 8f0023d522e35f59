"""A SparkSession configured for the shipment jobs.

Jobs do not depend on these settings for correctness (times are read with
explicit offsets and calendar parts are computed in UTC); they are the
settings a deployment is expected to start from.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: small shuffle partitions are coalesced (keeping
    # the cluster busy), and skewed join partitions are split.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scan splits of 256 MB keep the task count of a very large scan in the
    # hundreds of thousands rather than millions.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "parcelcast", conf: dict | None = None) -> SparkSession:
    """Session with the defaults above; `conf` overrides them.

    Set spark.sql.shuffle.partitions for the data size (high on a large
    cluster; AQE coalesces what turns out small) and spark.checkpoint.dir to
    shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
