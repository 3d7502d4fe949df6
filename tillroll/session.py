"""Session settings and shared-storage locations.

Wall-clock purchase times are stored as UTC instants, so the session time zone
must be UTC for day, month and hour buckets to mean shop-local time.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (purchase times are UTC wall-clock)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when it is unset (a
    local session, as in tests) a fresh local folder is created and set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tillroll-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    root = shared_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def written(table: DataFrame, name: str) -> DataFrame:
    """The table as written to a work folder and read back: computed once, of known size, safe from lost executors."""
    path = f"{new_work_dir(table.sparkSession, name)}/table"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def free_finished_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of each query as it ends, not when the session does; a setting made by the user stays."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if spark.sparkContext.getConf().get(key) is None:
        spark.conf.set(key, "true")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a work table that this run has written and nothing will read again."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
