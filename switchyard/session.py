"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC dates, adaptive execution with skew splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A header repeated in an upload maps to its last cell.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Calls are mostly keys in hex and cells in JSON, which zstd stores in much less room than snappy.
    "spark.sql.parquet.compression.codec": "zstd",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "switchyard") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(JOB_CONF)
    conf.update({
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.driver.memory": os.environ.get("SWITCHYARD_DRIVER_MEMORY", "8g"),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the session options the jobs rely on (UTC session zone, adaptive execution)."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by spark.checkpoint.dir.

    A local session without the setting (development, tests) gets a fresh local folder;
    any other session must name a shared folder, since executors may be lost at any time.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loads")
        named = tempfile.mkdtemp(prefix="switchyard-ckpt-")
    sc.setCheckpointDir(named)
    return named


def materialize(df: DataFrame) -> DataFrame:
    """Write df once as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several outputs: it is computed once, its
    lineage is cut (a lost executor re-reads the table instead of recomputing the upstream
    plan), downstream plans stay small, and each reads only the columns it needs.
    """
    root = checkpoint_dir(df.sparkSession)
    path = f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
