"""Session settings and the shared work folder.

Jobs that write (blocklist store, filtered logs, reports, stream checkpoints)
put their output under the folder the cluster names in ``spark.checkpoint.dir``,
which is shared storage on a cluster. Only a local session without that setting
gets a folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# splits skewed partitions at run time; the session zone is pinned to UTC;
# streaming state (per IP and second, per record id) lives in RocksDB on local
# disk with changelog checkpoints, not in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024**2) -> dict:
    """Settings sized for a run over ``input_bytes`` of input on ``total_cores`` cores.

    Scan splits of ``target_partition_bytes`` keep each task's input near the
    Parquet row-group size; the first shuffle starts with enough partitions for
    the whole input at that size (at least two waves of tasks), and adaptive
    execution then coalesces the ones that turn out small. For 100 TB on 8,000
    cores this gives about 400,000 initial shuffle partitions of 256 MB.
    """
    parts = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "clickguard", **conf) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    b = SparkSession.builder.master(master).appName(app_name)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.ui.enabled", "false")
    b = b.config("spark.ui.showConsoleProgress", "false")
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder, which is also
    registered as its checkpoint directory; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running clickguard jobs")
    root = tempfile.mkdtemp(prefix="clickguard-")
    sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/clickguard/{job}/{uuid.uuid4().hex}"
