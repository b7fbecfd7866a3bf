"""Session-level helpers: the shared work folder and recommended settings.

Jobs that write (warehouse tables, checkpoints, streaming state) keep their files
under the folder the cluster names in ``spark.checkpoint.dir``, which must be a
shared file system on a cluster. Only a local session without that setting gets a
private temporary folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster running these jobs should have. Adaptive execution re-plans
# joins from measured sizes (broadcasting only sides under the threshold), merges
# small shuffle partitions towards the advisory size and splits skewed join
# partitions (a hot product code, the guest customer account). Refreshes rewrite
# only the month partitions they touch. Streaming state (seen sales ids, running
# totals) lives in RocksDB so it can outgrow executor memory.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def unset_recommendations(spark: SparkSession) -> dict[str, str]:
    """Recommended settings this session does not have (for a start-up check)."""
    out = {}
    for key, value in RECOMMENDED_CONF.items():
        try:
            current = spark.conf.get(key)
        except Exception:
            current = None
        if current != value:
            out[key] = value
    return out


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's tables, checkpoints and state.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a fresh
    temporary folder (and that folder becomes its checkpoint directory); any other
    session without it is refused, because a machine-local folder is not shared by
    the executors of a cluster.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running these jobs"
            )
        root = tempfile.mkdtemp(prefix="stockroom-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/stockroom/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def fresh_name(prefix: str) -> str:
    """A new catalog-safe name, for a database that belongs to one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
