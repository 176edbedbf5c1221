"""Session settings and the shared working folder.

Transaction times carry no zone, so sessions run in UTC: a text time is read
as that wall-clock time and its day never moves.  Adaptive execution stays on
so that Spark re-plans joins with the sizes it sees at run time, coalesces
small shuffle partitions and splits skewed ones.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings this library expects; callers that own a session may apply them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


#: Starting points for a large cluster (about a thousand executors, tens of
#: terabytes per job): many shuffle partitions that adaptive execution
#: coalesces to ~256 MB, scan splits of 256 MB, broadcasts only under 64 MB of
#: measured size, and skewed shuffle partitions split from 512 MB on.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
}


def build_session(master: str = "local[*]", app_name: str = "paylake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above and no web UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so that every
    executor (and a restarted driver) sees them.  On a cluster it must be set.
    Only a local-mode session, whose executors share the driver's disk, gets a
    fresh temporary folder when the setting is missing.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paylake-"))
        value = spark.sparkContext.getCheckpointDir()
    return str(value).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/paylake/{name}-{uuid.uuid4().hex[:12]}"
