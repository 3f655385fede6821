"""Session settings and shared scratch space.

Jobs that write tables or cut lineage use the folder named by ``spark.checkpoint.dir``.
On a cluster that setting points at shared storage; it is read from the session and
never overridden.  Only on a single machine (a laptop, a test) may it be unset; a fresh local folder
is then created and registered.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution (runtime join
# selection, partition coalescing and skew-join splitting).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The category walk only follows parent links down from roots, so it cannot loop;
    # lift the recursion limits so that deep or very large trees are walked whole.
    "spark.sql.cteRecursionLevelLimit": "-1",
    "spark.sql.cteRecursionRowLimit": "-1",
}


def build_session(master: str | None = None, app_name: str = "shopkeep",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; on a single machine, a new local one if none is set."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.removeprefix("file:")
    configured = None
    try:
        configured = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        configured = None
    if not configured and sc is not None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if sc is not None and not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="shopkeep-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", configured)
        except Exception:
            pass
    if sc is not None:
        sc.setCheckpointDir(configured)
        configured = sc.getCheckpointDir() or configured
    return configured.removeprefix("file:")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is configured for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
