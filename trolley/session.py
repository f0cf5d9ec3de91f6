"""Spark session defaults and the shared working folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is on shared storage
(HDFS, object store, NFS), so tables written there survive the loss of any
executor and can be read by later jobs.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job benefits from. Adaptive execution re-plans joins and
# partition counts from runtime statistics and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


LOCAL_DRIVER_MEMORY = "8g"


def build_session(app_name: str = "trolley", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    ``master`` is left to spark-submit when ``None``. ``shuffle_partitions``
    should be sized so each shuffle partition holds roughly 128-256 MB at the
    target scale; adaptive execution coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # in local mode the driver JVM also runs every task; the 1 GB
            # default leaves joins and aggregates starved for memory
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own, as
    tests do; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="trolley-shared-")
        sc.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
        return path
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage so jobs "
        "can write tables that survive executor loss")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable output folder for ``job`` run over ``data_dir``.

    Reruns over the same input land in the same folder, which lets jobs
    replace earlier outputs.
    """
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()
                          if "://" not in data_dir else data_dir.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/trolley/{job}/{digest}"
