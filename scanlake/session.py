"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are designed for: UTC times, adaptive execution
# (partition coalescing and skew-join splitting) and RocksDB streaming state.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "scanlake",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or get a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new private folder, which is also
    registered as its checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job's "
                "checkpoints and intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="scanlake-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of a job."""
    return os.path.join(work_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame) -> DataFrame:
    """``df`` written under :func:`work_root` and read back, for the results of a loop.

    A checkpoint keeps the size that its plan was estimated at. Each join multiplies such
    estimates, so after some rounds planning takes longer than the work. Files have their
    true size.
    """
    path = new_work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
