"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.components import connected_components
from switchyard.llm.text import arrow_column, spaced_words, text_bytes
from switchyard.session import materialize

# Two halves of 32 bits: of at most three differing bits, one half has at most one.
HALVES = ((0, "shiftrightunsigned(fingerprint, 32)"), (1, "fingerprint & 4294967295"))
MAX_DISTANCE = 2
CROWDED = 64


def simhash(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint: each bit is set if it is in over half the shingles' hashes."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) < shingle:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[start:end], 42) for start, end in zip(starts, (ends[shingle - 1 :] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view(">i8")[0])


def fingerprint(shingle: int):
    """A column function: the SimHash fingerprint of a text (null or without words: 0)."""
    return arrow_column(lambda: lambda texts: pa.array([simhash(t, shingle) for t in text_bytes(texts)], pa.int64()), "long")


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most two bits apart.

    Every fingerprint is filed in a table under each of its halves. It then looks up, for each
    half, the value itself and those with one set bit cleared (of two halves one bit apart,
    one is the other with a bit cleared), and the complete distance of each match is verified.

    A half shared by more than 64 fingerprints would match all pairs of a dense group. All who
    meet such an entry are linked another way, just as exact: two fingerprints are at most two
    bits apart if and only if some value is at most one bit from both. So each names the 65
    values around it, and the at most 65 that name the same value are linked to one of them.

    The tables of halves hold many rows for each fingerprint, which Spark's size estimates miss. They
    are joined by sorting, since a broadcast would gather them all in Spark's driver.
    """
    if max_distance != MAX_DISTANCE:
        raise ValueError(f"fingerprints are linked at a distance of {MAX_DISTANCE} bits, not {max_distance}")
    halves = F.explode(F.array(*(F.struct(F.lit(i).alias("half"), F.expr(e).alias("value")) for i, e in HALVES)))
    filed = prints.select("fingerprint", halves.alias("h")).select("fingerprint", "h.half", "h.value")
    sizes = filed.groupBy("half", "value").agg(F.count("*").alias("n"))
    table = (
        filed.withColumnRenamed("fingerprint", "other")
        .join(sizes.where(F.col("n") <= CROWDED).hint("merge"), ["half", "value"], "left_semi")
        .unionByName(sizes.where(F.col("n") > CROWDED).select(F.lit(None).cast("long").alias("other"), "half", "value"))
    )
    ball = "explode(array_distinct(concat(array(value), transform(sequence(0, 31), i -> value & ~shiftleft(1L, i)))))"
    probes = filed.select("fingerprint", "half", F.expr(ball).alias("value"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))).between(1, MAX_DISTANCE)
    matches = materialize(
        probes.join(table.hint("merge"), ["half", "value"]).where(near | F.col("other").isNull()).select("fingerprint", "other").distinct()
    )
    around = "explode(concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i))))"
    crowds = (
        matches.where("other is null")
        .select("fingerprint", F.expr(around).alias("value"))
        .groupBy("value")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    )
    pairs = matches.where("other is not null").select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
    return pairs.unionByName(crowds)


def fingerprint_groups(rows: DataFrame, first: str) -> DataFrame:
    """For each distinct fingerprint of rows, the smallest value of column `first` in its group.

    All joins are sorted ones, as their tables grow with the corpus: a broadcast would take several
    times their size on disk in Spark's driver.
    """
    prints = materialize(rows.groupBy("fingerprint").agg(F.min(first).alias("own")))
    roots = connected_components(fingerprint_links(prints)).hint("merge")
    linked = prints.join(roots, prints["fingerprint"] == roots["node"])
    lowest = linked.groupBy("root").agg(F.min("own").alias("lowest"))
    groups = linked.join(lowest.hint("merge"), "root").select("node", "lowest").hint("merge")
    return prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("lowest", "own").alias("group_first")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The fingerprint of each document and component_id, the smallest document id of its group.

    Documents belong to one group if a chain of fingerprints at most max_distance bits apart
    connects them. Null texts and texts without words have fingerprint 0 and are linked like
    any other. Repeated rows stay; a null id never names a group, unless it has no other. An
    empty table gives no rows; other columns are left out.
    """
    if max_distance != MAX_DISTANCE:
        raise ValueError(f"fingerprints are linked at a distance of {MAX_DISTANCE} bits, not {max_distance}")
    rows = materialize(docs.select(F.col(doc_id).alias("id"), fingerprint(shingle)(F.col(text)).alias("fingerprint")))
    return rows.join(fingerprint_groups(rows, "id").hint("merge"), "fingerprint").select(
        F.col("id").alias(doc_id), "fingerprint", F.col("group_first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents, with one of each near-duplicate group: that with the smallest id.

    Of repeated ids one row stays. All columns are kept as they are.
    """
    if max_distance != MAX_DISTANCE:
        raise ValueError(f"fingerprints are linked at a distance of {MAX_DISTANCE} bits, not {max_distance}")
    rows = materialize(
        docs.select(
            F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.monotonically_increasing_id()).alias("key"),
            fingerprint(shingle)(F.col(text)).alias("fingerprint"),
            F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        )
    )
    firsts = fingerprint_groups(rows, "key").select(F.col("group_first").alias("key")).distinct()
    return rows.join(firsts, "key", "left_semi").select("row.*")
