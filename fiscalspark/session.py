"""Session and shared-storage helpers."""

import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs on a cluster: adaptive execution
# re-plans joins and coalesces partitions at run time and splits skewed join
# partitions; the UI stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "fiscalspark",
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write intermediate tables and their scratch output below it, so that
    every executor sees the same files and lineage can be cut safely.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is seen by every task.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fiscalspark-checkpoints-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; these jobs need a shared checkpoint folder")
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
