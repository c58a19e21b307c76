"""Session settings the jobs rely on, and the shared work folder.

The caller owns the ``SparkSession``. ``build_session`` is a convenience for
command-line runs and tests; on a cluster the same settings go into the
submit configuration.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join
    # partitions (a hot municipality or person key), and switch a join to
    # broadcast when the runtime size of one side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A partition counts as skewed when it is 5x the median and over 256 MB;
    # it is then split across tasks, with the other side's partition repeated.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_input_bytes: int, cores: int) -> dict[str, str]:
    """Starting shuffle settings for a cluster run over ``total_input_bytes`` of input.

    Shuffle partitions start at about one per 128 MB of input (at least two
    per core) and adaptive execution coalesces the small ones; scan splits
    stay at 128 MB so each task's input fits comfortably in executor memory.
    """
    partitions = max(2 * cores, total_input_bytes // (128 * 1024 * 1024))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.maxPartitionBytes": "128m",
    }


def build_session(master: str | None = None, app_name: str = "ipmlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra_conf or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep restart state write below it, so it must be
    on storage every executor sees. It is read from the session, never
    invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session: every task runs on this host, so a fresh
        # local folder is shared storage for it.
        root = tempfile.mkdtemp(prefix="ipmlens-checkpoint-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def result_dir(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of a job's results for one source folder, the same in every run."""
    return work_dir(spark, f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}", fresh=False)


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder below the checkpoint root for one job's tables.

    With ``fresh`` each call gets its own new folder, so no run ever has to
    delete the output of another.
    """
    suffix = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{checkpoint_root(spark)}/ipmlens/{suffix}"
