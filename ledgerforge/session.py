"""Session helpers: a recommended SparkSession and the shared work folder.

Jobs that persist intermediate results (lineage cuts, streaming checkpoints,
staged rewrites) put them under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage; it is read from the
session, never invented, except on a local master where a private temporary
folder is created when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "ledgerforge",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session configured the way the library expects: UTC wall time, AQE on.

    ``driver_memory`` matters only for a local master, where the driver JVM
    runs every task.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.optimizer.runtime.bloomFilter.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from ``spark.checkpoint.dir``.

    When unset on a local master, a fresh temporary folder is created and
    registered; on any other master the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ledgerforge-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "ledgerforge", purpose, uuid.uuid4().hex)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
