"""Packing of tokenized documents into training sequences of a fixed length, by best-two-fit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.text import ByteEncoder, ranks_file, text_bytes
from switchyard.session import materialize


def fill_bins(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Bins as (lengths in a bin, number of such bins) for counts[length] documents of each length.

    Each bin starts with the longest length left and greedily takes the longest that still
    fits. Then its shortest member gives way to two unpacked documents, if they fill the gap
    that its removal leaves more tightly. A bin is repeated for as long as its lengths last, so
    the work depends on the number of different lengths, not on the number of documents.
    """
    left, bins = counts.copy(), []
    while left.any():
        free = left.copy()

        def take(limit: int) -> int:
            fitting = np.flatnonzero(free[: limit + 1])
            if len(fitting):
                free[fitting[-1]] -= 1
                return int(fitting[-1])
            return 0

        members, gap = [], capacity
        while gap and (longest := take(gap)):
            members.append(longest)
            gap -= longest
        if gap and len(members) > 1:
            shortest = members[-1]
            space = gap + shortest
            lengths = np.flatnonzero(free[:space])
            if len(lengths):
                at = np.searchsorted(lengths, space - lengths, side="right") - 1
                partner = lengths[np.maximum(at, 0)]
                valid = (at >= 0) & ((partner != lengths) | (free[lengths] > 1))
                both = np.where(valid, lengths + partner, 0)
                best = int(both.argmax())
                if both[best] > shortest:
                    members[-1:] = sorted((int(lengths[best]), int(partner[best])), reverse=True)
        uses = Counter(members)
        times = min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= n * times
        bins.append((members, times))
    return bins


def placements(bins: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, columns (first rank, first bin, offset): documents of one length, numbered
    from 0, go to consecutive bins from each entry on."""
    used, entries, first_bin = Counter(), {}, 0
    for members, times in bins:
        offset = 0
        for length in members:
            entries.setdefault(length, []).append((used[length], first_bin, offset))
            used[length] += times
            offset += length
        first_bin += times
    return {length: np.array(rows, np.int64).T for length, rows in entries.items()}


def encode_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Token ids of every document and its end token, cut only where longer than the capacity.

    Columns: the document id, piece (from 0), start (tokens of the document before it), length,
    ids (little-endian unsigned 32-bit numbers), shard and nth (the piece is the nth of its
    length in that shard). The first piece of a cut document takes the remainder. A null text
    has only the end token.
    """
    ranks, end = ranks_file(tokenizer_dir), np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {id_type}, piece int, start long, length int, ids binary, shard int, nth long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, seen = ByteEncoder(ranks), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            source, rows = [], []
            for row, value in enumerate(text_bytes(batch.column(1))):
                ids = encoder.ids(value) + end
                total = len(ids) // 4
                start, stop = 0, total % capacity or min(total, capacity)
                piece = 0
                while start < total:
                    length = stop - start
                    source.append(row)
                    rows.append((piece, start, length, ids[4 * start : 4 * stop], shard, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            if rows:
                types = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                names = [doc_id, "piece", "start", "length", "ids", "shard", "nth"]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *columns], names)

    return docs.select(doc_id, text).mapInArrow(run, schema)


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to stored pieces (columns length, shard and nth).

    Pieces of one length are interchangeable, so only the count of each length (at most
    `capacity` numbers) reaches the driver, where the bins are planned. A piece's rank among
    all of its length is its number within its shard plus the pieces in earlier shards, so a
    very common length is never gathered in one task.
    """
    per_shard = pieces.groupBy("length", "shard").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_shard.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = placements(fill_bins(counts, capacity))

    def make(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lengths, ranks in batches:
            length, rank = lengths.to_numpy(), ranks.to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(rows):
                    first, bin_, at = plan[int(length[rows[0]])]
                    entry = np.searchsorted(first, rank[rows], side="right") - 1
                    sequence[rows] = bin_[entry] + rank[rows] - first[entry]
                    offset[rows] = at[entry]
            yield pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    place = F.arrow_udf(make, "sequence_id long, offset long").asNondeterministic()
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_shard.select("length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(offsets, ["length", "shard"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select(
        *(c for c in pieces.columns if c not in ("shard", "nth")), "at.sequence_id", "at.offset"
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_dir: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens; one row for each piece.

    Columns: the document id, piece, start, length, ids_crc32 (of the little-endian ids),
    sequence_id and offset; with keep_ids also the ids themselves. Offsets in a sequence have
    no gaps. Null and empty texts are packed as their end token alone, repeated rows are packed
    each time, an empty table gives no rows, and other columns are left out. Pieces are stored
    once, since their numbers within a shard must not change if a task runs again.
    """
    pieces = encode_pieces(docs, capacity, end_id, doc_id, text, tokenizer_dir).withColumn("ids_crc32", F.crc32("ids"))
    return place_pieces(materialize(pieces if keep_ids else pieces.drop("ids")), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences (sequence_id, ids) of a packing made with keep_ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))
