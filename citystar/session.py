"""Session helpers: the shared work folder and a session builder for command-line runs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Temporary folders of local sessions that name none, by application.
_private_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also set as the checkpoint folder.

    On a cluster this must be a folder every executor can reach (HDFS, S3, ...); the setting is
    read from the session and never invented. Only a local-mode session without the setting
    gets a private temporary folder, since there the driver is the only machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _private_dirs.get(spark.sparkContext.applicationId)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="citystar-")
        _private_dirs[spark.sparkContext.applicationId] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's tables and stream progress."""
    return f"{shared_dir(spark)}/citystar/{label}-{uuid.uuid4().hex[:12]}"


def build_session(app: str = "citystar", master: str | None = None,
                  shuffle_partitions: int = 2000) -> SparkSession:
    """A session tuned for large inputs, for command-line runs.

    Shuffles start wide (``shuffle_partitions``) and adaptive execution coalesces them to about
    128 MiB each, so the same jobs size themselves on a small test set and on a large cluster;
    skewed join partitions are split, and hot partition values of rebalanced writes are spread
    over several files. Input splits are 256 MiB. Streaming state is kept in RocksDB, on executors' disks.
    """
    builder = (SparkSession.builder.appName(app)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.files.maxPartitionBytes", "256m")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if master:  # else the one given to spark-submit, or Spark's own default
        builder = builder.master(master)
    return builder.getOrCreate()
