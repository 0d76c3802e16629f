"""Session settings for the jobs of this package.

The defaults favour large inputs: adaptive execution re-plans joins from runtime sizes (broadcasting a side
only when its measured size is under the threshold, splitting skewed partitions otherwise), partitions are
coalesced after shuffles, and the session time zone is UTC so calendar days never shift.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Broadcast a join side only when Spark measures it under this many bytes; bigger sides shuffle.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

LOCAL_DRIVER_MEMORY = "8g"

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
    "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Feed rows are 53 text columns wide. Keep generated methods within HotSpot's JIT size limit (falling
    # back to per-operator code beyond it), and let the JIT compile the large methods that remain.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
}


def build_session(app_name: str = "supplyline", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults; ``master`` is for local runs only."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # One JVM runs driver and executors in local mode; give it room beyond the 1 GiB default.
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for cut lineage and job state.

    It is the one ``spark.checkpoint.dir`` names or else the one given to ``setCheckpointDir``. A local master may do
    without: it takes a temporary folder. On a cluster a folder of one machine would not do, so none raises.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not re.match(r"local($|\[)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        current = tempfile.mkdtemp(prefix="supplyline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A named folder under the shared folder, for tables a job writes for its own later steps."""
    return os.path.join(shared_dir(spark), name)
