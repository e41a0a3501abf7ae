"""Folds by document id and bounded, repeatable samples for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds (null id: as '')."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, by: str, key: str, most: int) -> DataFrame:
    """About `most` rows at most for each value of `by`, chosen by a hash of `key`.

    One count per value decides which share of the hash range is kept, so the same rows are
    chosen at every run and nothing is gathered or sorted.
    """
    counts = rows.groupBy(by).agg(F.count("*").alias("n")).collect()
    keep = F.lit(False)
    for value, n in counts:
        share = min(BUCKETS, BUCKETS * most // n)
        keep = F.when(F.col(by).eqNullSafe(F.lit(value)), F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)) < share).otherwise(keep)
    return rows.where(keep)
