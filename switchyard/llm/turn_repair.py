"""Repair of conversation structure: the cheapest edits that give user and assistant turns in turn.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Every turn can be kept, given another role or deleted, and empty turns can be
inserted anywhere; interval parsing finds the cheapest edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.text import arrow_column

# What the turns so far amount to, and how the next role's initial continues it.
START, AFTER_SYSTEM, AFTER_USER, AFTER_PAIR = range(4)
CONTINUES = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_PAIR,
    (AFTER_PAIR, "u"): AFTER_USER,
}
COMPLETE = START, AFTER_PAIR
LEGAL_PAIRS = {"su", "ua", "au"}

INSERT_COST, NEW_ROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Turns per span that one task parses: 2 to the power of this.
SPAN_BITS = 12

# The cells of a span: for each nonterminal, its cheapest edits as (cost, audit). A nonterminal is
# a pair of states, those before and after the span. The grammar in Chomsky normal form has the rules
# (p, r) -> (p, q) (q, r) for all states, besides those for single turns in turn_cells.
Cells = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    cells: Cells = {}
    for (before, middle), (cost, audit) in left.items():
        for after in range(4):
            if found := right.get((middle, after)):
                edits = cost + found[0], audit + found[1]
                cells[before, after] = min(edits, cells.get((before, after), edits))
    return cells


def insertions() -> Cells:
    """The cells of a span without turns: any number of inserted user and assistant turns."""
    nothing = {(state, state): (0, "") for state in range(4)}
    one = {(p, q): (INSERT_COST, "I") for (p, role), q in CONTINUES.items() if role != "s"}
    closed = nothing
    for _ in range(4):  # no cheapest path visits a state twice
        closed = joined(closed, nothing | one)
    return closed


NO_TURNS = insertions()


@lru_cache
def turn_cells(kind: str) -> Cells:
    """The cells of one turn, with insertions on both sides.

    kind is the role's initial, in upper case for a truncated text, or "-" for a turn that has to go.
    """
    cells = {(state, state): (DELETE_COST, "D") for state in range(4)}
    if kind != "-":
        extra = TRUNCATED_COST * kind.isupper()
        for (before, role), after in CONTINUES.items():
            if role == kind.lower():
                cells[before, after] = extra, "K"
            elif role != "s":
                cells[before, after] = NEW_ROLE_COST + extra, "R"
    return joined(joined(NO_TURNS, cells), NO_TURNS)


def all_joined(spans: list[Cells]) -> Cells:
    """The cells of neighbouring spans taken together, by spans of doubling length.

    Every way of splitting a span gives the same cells: joining is associative, and edits of the
    same cost are never the beginning of one another. So one split of each span is enough.
    """
    while len(spans) > 1:
        pairs = [joined(*spans[i : i + 2]) for i in range(0, len(spans) - 1, 2)]
        spans = pairs + spans[2 * len(pairs) :]
    return spans[0] if spans else NO_TURNS


@lru_cache(20_000)
def parse(kinds: str) -> Cells:
    """The cells of a span of turns."""
    return all_joined([turn_cells(kind) for kind in kinds])


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of a complete conversation."""
    return min(cells[START, end] for end in COMPLETE if (START, end) in cells)


CELLS_TYPE = "array<struct<before int, after int, cost long, audit string>>"


def span_cells(kinds: pa.Array) -> pa.Array:
    names = ("before", "after", "cost", "audit")
    types = pa.int32(), pa.int32(), pa.int64(), pa.string()
    rows = [[dict(zip(names, (*states, *edits))) for states, edits in parse(span.as_py()).items()] for span in kinds]
    return pa.array(rows, pa.list_(pa.struct(list(zip(names, types)))))


def whole_conversations(spans: pa.Array) -> pa.Array:
    found = []
    for row in spans.to_pylist():
        cells = [{(c["before"], c["after"]): (c["cost"], c["audit"]) for c in span["cells"]} for span in row]
        cost, audit = cheapest(all_joined(cells))
        initials = "".join(span["initials"] for span in row)
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
        found.append({"illegal": illegal, "cost": cost, "audit": audit})
    return pa.array(found, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))


def described(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with what orders them (place, role, content) and what can be wrong with each."""
    ending = F.right(F.rtrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE_SPACE)), F.lit(1))
    return turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"),
        F.coalesce(F.col(turn).cast("long"), F.lit(-(2**63))).alias("place"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.xxhash64(text).alias("content"),
        (ending == "").alias("is_blank"),
        (~ending.isin("", ".", "!", "?")).alias("is_cut"),
        F.col(text).alias("text"),
    )


def examine_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend its structure.

    gaps: turn numbers missing between the first and the last. blank, duplicate, truncated: turns
    by their first fault: no text but white space; role and text of an earlier turn; an end other
    than . ! or ?. illegal: neighbouring turns whose roles may not follow each other. cost, audit:
    the edits in order, K keep, R other role, D delete (required for blank and duplicate turns),
    I insert; of several cheapest ones the first in ASCII order.

    A null turn number comes first; turns of equal number are ordered by role and a hash of the
    text. Null text is blank and a null role no role. Turns without a conversation are left out,
    an empty table gives no rows, and other columns are ignored.

    Copies of a row are counted before anything is gathered, and long conversations are parsed in
    spans of 4096 turn numbers by several tasks; only the spans' cells meet.
    """
    rows = described(turns, conv_id, turn, role, text).drop("text")
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    content = ["conv_id", "role", "content"]
    firsts = rows.groupBy(*content).agg(F.min("place").alias("place")).withColumn("is_first", F.lit(True))
    rows = rows.join(firsts, [*content, "place"], "left")
    sound = F.col("is_first").isNotNull() & ~F.col("is_blank")
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = F.when(sound, F.when(F.col("is_cut"), F.upper(known)).otherwise(known)).otherwise("-")
    number = F.when(F.col("place") > -(2**63), F.col("place"))
    turn_rows = F.struct(
        "place",
        "role",
        "content",
        F.repeat(initial, F.col("copies").cast("int")).alias("initials"),
        F.rpad(kind, F.col("copies").cast("int"), "-").alias("kinds"),
    )
    spans = rows.groupBy("conv_id", F.shiftright("place", SPAN_BITS).alias("span")).agg(
        F.sort_array(F.collect_list(turn_rows)).alias("turns"),
        F.min(number).alias("low"),
        F.max(number).alias("high"),
        F.sum(F.when(F.col("is_blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("is_blank"), 0).otherwise(F.col("copies") - sound.cast("int"))).alias("duplicate"),
        F.count_if(sound & F.col("is_cut")).alias("truncated"),
    )
    text_of = lambda field: F.array_join(F.col(f"turns.{field}"), "")
    parsed = spans.withColumn("cells", arrow_column(lambda: span_cells, CELLS_TYPE)(text_of("kinds")))
    numbers = F.when(F.col("low").isNotNull(), F.size(F.array_distinct("turns.place")))
    whole = parsed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("span", text_of("initials").alias("initials"), "cells"))).alias("spans"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum(numbers), F.lit(0)).alias("gaps"),
        *(F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    edits = arrow_column(lambda: whole_conversations, "struct<illegal long, cost long, audit string>")
    return whole.withColumn("edits", edits("spans")).select(
        F.col("conv_id").alias(conv_id), "gaps", "blank", "duplicate", "truncated", "edits.*"
    )


def repair_conversations(
    turns: DataFrame,
    examined: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The turns that the edits of examine_conversations leave: conversation, position, role, text, edit.

    Each conversation's turns lie in one partition, one after another, so that they can be written or
    hashed without another shuffle. They pass through a task one by one, whatever their number.
    """
    rows = described(turns, conv_id, turn, role, text).select(
        "conv_id", F.lit(None).cast("string").alias("audit"), "place", "role", "content", "text"
    )
    audits = examined.select(F.col(conv_id).alias("conv_id"), "audit")
    together = rows.unionByName(audits, allowMissingColumns=True).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", F.col("audit").isNull(), "place", "role", "content")
    id_type = turns.schema[conv_id].dataType.simpleString()
    return (
        ordered.select("conv_id", "audit", "role", "text")
        .mapInArrow(edited, f"conversation {id_type}, position long, role string, text string, edit string")
        .toDF(conv_id, "position", role, text, "edit")
    )


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to ordered turns. Each conversation begins with a row that holds its audit."""
    conversation, audit, done, position, system = None, "", 0, 0, 0
    for batch in batches:
        kept: list[tuple] = []

        def insert_turns() -> None:
            nonlocal done, position
            while audit[done : done + 1] == "I":
                kept.append((conversation, position, ("user", "assistant")[(position - system) % 2], "", "I"))
                done, position = done + 1, position + 1

        for next_conversation, next_audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if next_audit is not None:
                conversation, audit, done, position, system = next_conversation, next_audit, 0, 0, 0
                insert_turns()
                continue
            edit, done = audit[done], done + 1
            if edit != "D":
                system = system or int(position == 0 and edit == "K" and role[:1] == "s")
                new_role = role if edit == "K" else ("user", "assistant")[(position - system) % 2]
                kept.append((conversation, position, new_role, text, edit))
                position += 1
            insert_turns()
        types = [batch.schema[0].type, pa.int64(), pa.string(), pa.string(), pa.string()]
        columns = zip(*kept) if kept else [[]] * 5
        names = ["conversation", "position", "role", "text", "edit"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
