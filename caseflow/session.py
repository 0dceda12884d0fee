"""Session settings and lineage cutting.

Jobs read the shared checkpoint folder from the session
(``spark.checkpoint.dir``, or the SparkContext's checkpoint directory). They
never invent a machine-local folder: on a cluster every executor must see the
same storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns a join into a broadcast
# only after measuring the smaller side at run time. RocksDB keeps the state of
# streams on the executors' disks.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, or an error explaining how to set one."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors (for example on HDFS or S3)"
        )
    return found


def new_run_folder(spark: SparkSession) -> str:
    """The name of a new folder for one run's tables, inside the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/caseflow-runs/{uuid.uuid4().hex}"


def lineage_cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows twice (for example
    range-partition boundaries chosen by sampling) and where a recomputation
    after a lost executor should restart from stored data.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
