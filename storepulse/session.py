"""Session settings and the shared working folder.

Jobs that write (snapshots, restartable loads, streams) keep their state under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
on shared storage, so that a lost executor's work can be redone elsewhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at run time, splits skewed join partitions, and the
# session time zone is pinned so that no result depends on it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the settings the jobs are written for to a session builder.

    ``spark.sql.shuffle.partitions`` is left to the caller: size it so that a
    shuffle partition holds about 100-200 MB at the data's scale; adaptive
    execution then coalesces small partitions and splits skewed join ones.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only when unset.

    On a cluster the setting is always present and is used as is.  A local
    session without it (a test, a laptop run) gets a fresh folder of its own.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="storepulse-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
