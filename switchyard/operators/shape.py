"""Row-shaping operators: ranked top-k, scalar attachment, stable ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (a global aggregate) to every row of df.

    The one-row side is broadcast; the join key is a constant, so no data moves for df.
    """
    key = "__scalar_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows in `order`. Spark plans this as a per-partition top-k merged on the
    Spark driver (TakeOrderedAndProject), so no full sort or shuffle of df happens."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """top_k with a 1..k rank column, numbered over the k kept rows only."""
    kept = top_k(df, k, order)
    w = Window.orderBy(*order)
    return kept.withColumn(rank_name, F.row_number().over(w))


def top_k_per_value(df: DataFrame, column: str, values: list, k: int, order: list[Column],
                    rank_name: str = "rank") -> DataFrame:
    """The first k rows in `order` for each of some values of `column`, with their rank, in one pass.

    Spark cuts each task's rows to k for each value before they are gathered, so no task ever
    holds a whole group.
    """
    w = Window.partitionBy(column).orderBy(*order)
    return df.filter(F.col(column).isin(values)).withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
