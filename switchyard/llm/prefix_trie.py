"""A trie of conversations: which beginnings they share, and what is saved by storing those once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.running import SUM, XOR, running_totals
from switchyard.session import materialize

BLOCK_BITS = 12  # turn numbers per block of a long conversation: 2 to the power of this
KEY = ["depth", "a", "b"]  # a node: its depth and 128 bits of hash over the turns that lead to it


def conversation_steps(
    turns: DataFrame, conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The nodes that each conversation passes, from the root to its last turn.

    Columns: conv_id; depth, a, b (the node); up_a, up_b (its parent); words_before, words (in the
    texts above the node, and up to it). conversations lists all ids, also those without turns.
    A null turn number comes first, equal ones are ordered by a hash of role and text. Null role and
    text count as empty; turns without an id, or with one that isn't listed, are left out.
    """
    said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"),
        F.coalesce(F.col(turn).cast("long"), F.lit(-(2**63))).alias("place"),
        F.xxhash64(F.lit(1), *said).alias("one"),
        F.xxhash64(F.lit(2), *said).alias("two"),
        F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n"),
    )
    rows = materialize(rows.withColumn("block", F.shiftright("place", BLOCK_BITS)))
    rows = running_totals(rows, "conv_id", "block", ["place", "one", "two"], depth=(SUM, F.lit(1)), words=(SUM, F.col("n")))
    tagged = rows.select(
        "conv_id", "depth", "words", "n", F.shiftright("depth", BLOCK_BITS).alias("block"),
        F.xxhash64("depth", "one").alias("one"), F.xxhash64("depth", "two").alias("two"),
    )
    hashed = running_totals(materialize(tagged), "conv_id", "block", ["depth"], a=(XOR, F.col("one")), b=(XOR, F.col("two")))
    below = hashed.select(
        "conv_id", *KEY, F.col("a").bitwiseXOR(F.col("one")).alias("up_a"), F.col("b").bitwiseXOR(F.col("two")).alias("up_b"),
        (F.col("words") - F.col("n")).alias("words_before"), "words",
    )
    ids = conversations.select(F.col(conv_id).alias("conv_id")).where("conv_id is not null").distinct()
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = ids.select("conv_id", *(zero.alias(c) for c in KEY), none.alias("up_a"), none.alias("up_b"), zero.alias("words_before"), zero.alias("words"))
    return materialize(below.join(ids, "conv_id", "left_semi").unionByName(roots))


def conversation_ends(steps: DataFrame) -> DataFrame:
    """The node at which each conversation ends: conv_id, depth, a, b, words."""
    last = F.max(F.struct(*KEY, "words")).alias("last")
    return steps.groupBy("conv_id").agg(last).select("conv_id", "last.*")


def prefix_trie(steps: DataFrame, ends: DataFrame) -> DataFrame:
    """One row for each node of the trie: each distinct beginning of a conversation, the root included.

    Columns: depth, a, b (the node); conv_id, the smallest id of the conversations that begin with it;
    parent_conv_id, that of its parent; n_convs, how many begin with it; n_children; n_leaves, the
    childless nodes in its subtree, itself included; saved_tokens, the words of the subtree's turns
    that need not be stored again for further conversations.

    Identical conversations are collapsed into one sequence with a weight. Those that other sequences
    continue are dropped by an anti-join, which leaves the leaves. All columns are then sums over
    the sequences that pass a node, so a node that every conversation passes is no large group.
    Subtrees need no walk: the nodes of which a sequence has the smallest id are the lower part of its
    path, from depth `own` on, and what it repeats of others' turns lies above.
    """
    sequences = materialize(ends.groupBy(*KEY, "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")))
    weights = sequences.select("conv_id", "weight", F.col("depth").alias("length"), F.col("words").alias("all_words"))
    paths = steps.join(weights, "conv_id")
    nodes = materialize(
        paths.groupBy(*KEY).agg(
            F.min("conv_id").alias("conv_id"), *(F.min(c).alias(c) for c in ("up_a", "up_b", "words_before"))
        )
    )
    continued = paths.where("depth < length").select(*KEY).distinct()
    leaves = sequences.join(continued, KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    tops = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "words_before", "up_a", "up_b")).alias("top"))
    parents = nodes.select(F.col("depth") + 1, "a", "b", "conv_id").toDF("own", "up_a", "up_b", "above")
    tops = tops.select("conv_id", F.col("top.depth").alias("own"), F.col("top.words_before").alias("others"), "top.up_a", "top.up_b")
    tops = tops.join(parents, ["own", "up_a", "up_b"], "left").select("conv_id", "own", "others", "above")
    known = weights.join(tops, "conv_id", "left").join(leaves, "conv_id", "left")
    own = F.coalesce("own", F.col("length") + 1)
    repeated = F.greatest(F.coalesce("others", "all_words") - F.col("words_before"), F.lit(0))
    parent = F.when(F.col("depth") > F.col("own"), F.col("conv_id")).otherwise(F.col("above"))
    return (
        steps.join(known, "conv_id")
        .groupBy(*KEY)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min(F.when(F.col("depth") >= F.col("own"), parent)).alias("parent_conv_id"),
            F.sum("weight").alias("n_convs"),
            F.count_if((own <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))).alias("n_children"),
            F.count("leaf").alias("n_leaves"),
            F.sum((F.col("weight") - 1) * (F.col("all_words") - F.col("words_before")) + repeated).alias("saved_tokens"),
        )
    )
