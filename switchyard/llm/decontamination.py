"""Benchmark passages in training documents, found with suffix arrays over the training text."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.text import alphanumeric_words, arrow_column, text_bytes

MATCH = "struct<item_id:string, item_word:int, doc_word:int, length:int>"
WORDS_PER_BLOCK = 4_000_000


class TestSuffixes:
    """The suffixes of a block of benchmark items, to be searched in shards of training text.

    A suffix is known by its first `window` words; an item with fewer words has one suffix, of
    all its words. Where an item repeats these words, the first place stands for all, so that text
    of few words over and over gives no more matches than it has words. Words are numbered from 1
    within the block; 0 stands for any other word.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.numbers = {word: n for n, word in enumerate(sorted({w for _, words in items for w in words}), 1)}
        self.names, keys, self.item, self.at, self.length = [name for name, _ in items], [], [], [], []
        for item, (_, words) in enumerate(items):
            numbers = [self.numbers[word] for word in words]
            length, seen = min(window, len(words)), set()
            for at in range(len(words) - length + 1 if words else 0):
                key = numbers[at : at + length]
                if tuple(key) in seen:
                    continue
                seen.add(tuple(key))
                keys.append(key + [0] * (window - length))
                self.item.append(item)
                self.at.append(at)
                self.length.append(length)
        self.keys = np.array(keys, ">u4").reshape(-1, window)
        self.item, self.at, self.length = (np.array(x, np.int64) for x in (self.item, self.at, self.length))

    def search(self, documents: list[list[bytes]]) -> list[np.ndarray]:
        """Longest matches as rows (document, document word, item, item word, length)."""
        sizes = np.array([len(words) + 1 for words in documents])
        shard = np.zeros(sizes.sum() + self.window, np.int64)  # documents end in a 0
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        for start, words in zip(starts.tolist(), documents):
            shard[start : start + len(words)] = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        # A suffix can only match where enough benchmark words follow each other.
        stops = np.flatnonzero(shard == 0)
        positions = np.flatnonzero(shard)
        run = stops[np.searchsorted(stops, positions)] - positions
        positions = positions[run >= self.length.min(initial=self.window)]
        words = shard[positions[:, None] + np.arange(self.window)].astype(">u4")
        words[np.cumsum(words == 0, axis=1) > 0] = 0
        suffixes = _sortable(words)
        order = np.argsort(suffixes, kind="stable")
        suffixes, positions = suffixes[order], positions[order]

        low = np.searchsorted(suffixes, _sortable(self.keys), side="left")
        last = np.where(np.arange(self.window) < self.length[:, None], self.keys, np.uint32(2**32 - 1)).astype(">u4")
        high = np.searchsorted(suffixes, _sortable(last), side="right")
        found = np.maximum(high - low, 0)
        test = np.repeat(np.arange(len(found)), found)
        within = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        place = positions[np.repeat(low, found) + within]

        # Neighbouring matches on one diagonal are parts of one longer match.
        item, at, length = self.item[test], self.at[test], self.length[test]
        order = np.lexsort((at, place - at, item))
        item, at, length, place = item[order], at[order], length[order], place[order]
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (np.diff(place) != 1) | (np.diff(at) != 1)
        first = np.flatnonzero(new)
        longest = np.diff(np.append(first, len(item))) - 1 + length[first]
        document = np.searchsorted(starts, place[first], side="right") - 1
        rows = np.stack([document, place[first] - starts[document], item[first], at[first], longest], axis=1)
        return rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]


def _sortable(words: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort in the same order."""
    return np.ascontiguousarray(words).view(f"S{4 * words.shape[1]}").ravel()


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int):
    """The benchmark in blocks of bounded size, as suffixes to search."""
    items, size = [], 0
    for name, value in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        items.append((name, alphanumeric_words((value or "").encode())))
        size += len(items[-1][1])
        if size >= WORDS_PER_BLOCK:
            yield TestSuffixes(items, window)
            items, size = [], 0
    yield TestSuffixes(items, window)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add n_words, n_hit and matches to each document.

    Each batch of documents is a shard with its own suffix array, in which every benchmark
    suffix is searched by bisection. matches lists the longest verbatim passages of at least
    `window` words (or a whole shorter item): item_id, first word in the item and the document,
    and length in words; where an item repeats itself, a passage may be listed in parts. n_hit
    counts the document's words in any match. Documents are not shuffled; repeated rows stay. The benchmark is searched in blocks of a bounded number of words.

    Null and empty texts have no words and no match; an item without words matches nothing; an
    item without an id matches with a null item_id. Existing columns of the added names are
    replaced.
    """

    def searched(block):
        def make():
            suffixes = block.value

            def run(texts: pa.Array) -> pa.Array:
                documents = [alphanumeric_words(value) for value in text_bytes(texts)]
                rows = suffixes.search(documents)
                counts = np.bincount(rows[:, 0], minlength=len(documents))
                matches = pa.StructArray.from_arrays(
                    [
                        pa.array(suffixes.names, pa.string()).take(pa.array(rows[:, 2])),
                        *(pa.array(rows[:, c], pa.int32()) for c in (3, 1, 4)),
                    ],
                    ["item_id", "item_word", "doc_word", "length"],
                )
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), matches)
                return pa.StructArray.from_arrays(
                    [pa.array(map(len, documents), pa.int64()), lists], ["n_words", "matches"]
                )

            return run

        return arrow_column(make, f"struct<n_words:bigint, matches:array<{MATCH}>>")

    context = docs.sparkSession.sparkContext
    found = []
    result = docs.drop("n_words", "n_hit", "matches")
    for block in _blocks(benchmark, item_id, item_text, window):
        found.append(f"__searched_{len(found)}")
        result = result.withColumn(found[-1], searched(context.broadcast(block))(F.col(text)))
    matches = F.concat(*(F.col(f"{name}.matches") for name in found))
    hit = """aggregate(array_sort(transform(matches, m -> struct(m.doc_word as a, m.doc_word + m.length as b))),
             struct(0 as upto, 0L as n),
             (s, m) -> struct(greatest(s.upto, m.b) as upto, s.n + greatest(0, m.b - greatest(s.upto, m.a)) as n), s -> s.n)"""
    return (
        result.withColumn("n_words", F.col(f"{found[0]}.n_words"))
        .withColumn("matches", matches)
        .withColumn("n_hit", F.expr(hit))
        .drop(*found)
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark, with their columns unchanged."""
    kept = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[text].alias("text"))
    return benchmark_matches(kept, benchmark, window).where(F.size("matches") == 0).select("row.*")
