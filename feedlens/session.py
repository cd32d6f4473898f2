"""Session settings the library relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event hours are computed from epoch seconds without the session zone,
    but timestamps are displayed and compared as UTC instants everywhere,
    so every job sets it before it builds a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the session names for checkpoints, if any.

    Jobs that must cut lineage or keep intermediate tables put them under
    this folder: on a cluster it is a shared file system that survives the
    loss of an executor.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    return None


def configure_for_scale(spark: SparkSession, total_cores: int, shuffle_partition_mb: int = 256) -> SparkSession:
    """Session settings for large inputs on a cluster with ``total_cores`` executor cores.

    * adaptive execution re-plans at run time: it coalesces small shuffle
      partitions towards ``shuffle_partition_mb``, splits skewed join
      partitions and splits hot partitions of rebalanced writes;
    * the initial shuffle width is three tasks per core, so the largest
      shuffles start with partitions that fit in executor memory and
      adaptive execution only has to merge;
    * file scans cut splits of ``shuffle_partition_mb`` as well.
    """
    size = f"{shuffle_partition_mb}m"
    for key, value in {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(1, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.session.timeZone": "UTC",
    }.items():
        spark.conf.set(key, value)
    return spark


def ensure_session(spark: SparkSession) -> SparkSession:
    """UTC, and a checkpoint folder for jobs that cut lineage or keep tables.

    The folder named by the session (``spark.checkpoint.dir``) is used as
    is.  Only a local session without one gets a fresh scratch folder of its
    own; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.

    Rows go to Python in batches of a few MB, as texts can be very long.
    Tables of many small folders are listed by a few tasks for each core, not
    by one task for each folder.
    """
    ensure_utc(spark)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    if checkpoint_root(spark):
        return spark
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return spark
