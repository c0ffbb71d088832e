"""Session settings and the shared work folder used for checkpoints and staged output."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC session time, adaptive execution with
# skew-join splitting and partition coalescing, Arrow for Python batches, and
# removal of checkpoint files once nothing refers to their data.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tablekit", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


WORK_DIR_KEY = "spark.tablekit.workDir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is the cluster's ``spark.checkpoint.dir``. A session without one gets a
    fresh folder of its own in its warehouse, which all executors share as well,
    and which is registered as the context's checkpoint folder. On a cluster, a
    warehouse on the machines' own disks is refused, since they don't share it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK_DIR_KEY, None)
    if not configured:
        warehouse = re.sub("^file:/+", "file:///", spark.conf.get("spark.sql.warehouse.dir"))
        if not sc.master.startswith("local") and re.match("file:|/", warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = f"{warehouse.rstrip('/')}/tablekit-{uuid.uuid4().hex[:12]}"
        spark.conf.set(WORK_DIR_KEY, configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def latest_path(spark: SparkSession, name: str) -> str | None:
    """The newest path that ``fresh_path`` gave out for ``name`` and that exists, also from earlier sessions."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark).rstrip('/')}/{name}-*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max(((s.getModificationTime(), s.getPath().toString()) for s in found), default=(0, None))[1]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
