"""Session settings and the shared working folder.

Every job sets the session time zone to UTC (months, days and the ISO text of
the landing files are all UTC) and turns on adaptive execution, so that Spark
picks broadcast joins only after measuring the real size of a side, splits
skewed join partitions and coalesces small shuffle partitions at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_DIR_CONF = "fleetlens.store.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin UTC and the adaptive-execution settings the jobs rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Split a busy key even where the aggregate after the join then needs a shuffle.
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Order: the ``fleetlens.store.dir`` setting, then ``spark.checkpoint.dir``,
    then a checkpoint folder already set on the context. Only a local session
    with none of these gets a fresh temporary folder of its own; on a cluster
    a missing setting is an error, because a machine-local folder would not be
    visible to the executors.
    """
    for key in (STORE_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="fleetlens-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir (or fleetlens.store.dir) to a shared folder"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/fleetlens/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/fleetlens/checkpoints")
    return sc.getCheckpointDir()
