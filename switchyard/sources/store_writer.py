"""Writing new versions of store tables.

Parquet has no in-place update: a maintenance job writes the changed tables to a new store
folder and the caller switches to it. A path that is being read is never overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from switchyard.session import checkpoint_dir
from switchyard.sources.layout import MONTH_COLUMN


def new_store_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's output under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "stores", f"{purpose}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, store_dir: str, name: str) -> DataFrame:
    """Write df as table `name` under store_dir and return it read back from there. Calls laid out
    by month stay so."""
    path = os.path.join(store_dir, f"{name}.parquet")
    months = [MONTH_COLUMN] if MONTH_COLUMN in df.columns else []
    df.write.mode("errorifexists").partitionBy(*months).parquet(path)
    return df.sparkSession.read.parquet(path)
