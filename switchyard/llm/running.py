"""Running totals along ordered rows, where one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How partial totals are made and how two of them are put together.
SUM = F.sum, lambda a, b: a + b
XOR = F.bit_xor, lambda a, b: a.bitwiseXOR(b)


def running_totals(rows: DataFrame, key: str, block: str, order: list[str], **totals: tuple) -> DataFrame:
    """rows with the totals of all rows of the same key up to and including each row.

    totals: for each new column, SUM or XOR and the column to add up (never null). Blocks are
    neighbouring rows of a key: running totals are computed within each block by itself, and only
    one row per block is added up along the key. rows is read twice, so store it first.
    """
    upto = Window.partitionBy(key, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(key, block).agg(*(how[0](column).alias(name) for name, (how, column) in totals.items()))
    before = blocks.select(
        key, block, *(F.coalesce(how[0](name).over(earlier), F.lit(0)).alias(f"{name} before") for name, (how, _) in totals.items())
    )
    within = rows.select("*", *(how[0](column).over(upto).alias(name) for name, (how, column) in totals.items()))
    return within.join(before, [key, block]).select(
        *rows.columns, *(how[1](F.col(name), F.col(f"{name} before")).alias(name) for name, (how, _) in totals.items())
    )
