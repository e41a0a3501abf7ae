"""Likelihood of texts under a hidden Markov language model trained on the whole corpus."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.sampling import bounded_sample
from switchyard.llm.text import arrow_column, spaced_words, text_bytes
from switchyard.session import materialize

END = b"\n"  # white space, so no word of a text
STATES = 6
ENDINGS = 1024
TOKENS_AT_ONCE = 500_000
LEAST_COUNT = 8  # a rarer word says too little about states of its own


def ending_class(word: bytes) -> int:
    """The class of a rare word, by its last three bytes."""
    return zlib.crc32(word[-3:]) % ENDINGS


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns word and n: how often each word, and the end of a text, occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(counts, pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in text_bytes(batch.column(0)):
                counts.update(spaced_words(value))
            counts[END] += len(batch)
            if len(counts) > 400_000:
                yield flush()
                counts.clear()
        if counts:
            yield flush()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Sequences:
    """Class numbers of several texts laid out by time, so that one step advances all texts.

    Texts are sorted by length, longest first; at time t the first active[t] of them go on.
    """

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(text) for text in texts])
        self.order = np.argsort(-sizes, kind="stable")
        sizes = sizes[self.order]
        self.active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
        self.at = np.concatenate(([0], np.cumsum(self.active)))
        time = np.concatenate([np.arange(size) for size in sizes])
        self.classes = np.empty(len(time), np.int64)
        self.classes[self.at[time] + np.repeat(np.arange(len(sizes)), sizes)] = np.concatenate([texts[i] for i in self.order])


class HiddenMarkovModel:
    """start (states), moves (states x states) and emits (classes x states) of a hidden Markov model."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    def forward(self, sequences: Sequences, keep: bool = False):
        """log10 likelihood of each text by the scaled forward recursion; with keep also the
        scaled probabilities and scales of every step."""
        likelihood, states = np.zeros(len(sequences.order)), self.start[None]
        kept, scales = (np.empty((len(sequences.classes), len(self.start)), np.float32), np.empty(len(sequences.classes))) if keep else (None, None)
        for t, n in enumerate(sequences.active):
            step = slice(sequences.at[t], sequences.at[t] + n)
            states = (states[:n] @ self.moves if t else states) * self.emits[sequences.classes[step]]
            scale = states.sum(axis=1)
            states /= scale[:, None]
            if keep:
                kept[step], scales[step] = states, scale
            likelihood[:n] += np.log10(scale)
        result = np.empty_like(likelihood)
        result[sequences.order] = likelihood
        return (result, kept, scales) if keep else result

    def expect(self, sequences: Sequences, totals: Expectations) -> None:
        """Add the expected counts of starts, moves and emissions (one Baum-Welch pass)."""
        _, ahead, scales = self.forward(sequences, keep=True)
        later = np.ones((sequences.active[-1], len(self.start)))
        weights = ahead  # becomes the state probabilities, step by step from the end
        for t in range(len(sequences.active) - 1, 0, -1):
            n, step = sequences.active[t], slice(sequences.at[t], sequences.at[t + 1])
            back = self.emits[sequences.classes[step]] * later / scales[step, None]
            before = slice(sequences.at[t - 1], sequences.at[t - 1] + n)
            totals.moves += self.moves * (ahead[before].T @ back)
            weights[step] = ahead[step] * later
            later = np.concatenate([back @ self.moves.T, np.ones((sequences.active[t - 1] - n, len(self.start)))])
        first = slice(0, sequences.active[0])
        weights[first] = ahead[first] * later
        totals.start += weights[first].sum(axis=0)
        for state in range(len(self.start)):
            totals.emits[:, state] += np.bincount(sequences.classes, weights[:, state], len(self.emits))


class Expectations:
    """Expected counts of one Baum-Welch pass."""

    def __init__(self, classes: int, states: int = STATES):
        self.start, self.moves, self.emits = np.zeros(states), np.zeros((states, states)), np.zeros((classes, states))

    def model(self, shares: np.ndarray) -> HiddenMarkovModel:
        """The model that these counts make likeliest, smoothed towards the classes' shares."""
        emits = self.emits + 0.5 * shares[:, None] * len(shares) ** 0.5
        moves = self.moves + 0.1
        return HiddenMarkovModel(
            (self.start + 0.1) / (self.start + 0.1).sum(),
            moves / moves.sum(axis=1, keepdims=True),
            emits / emits.sum(axis=0),
        )


class Vocabulary:
    """Classes of words: one for each frequent word and the end, and one for each ending of rare words."""

    def __init__(self, frequent: list[tuple[bytes, int]], total: int, distinct: int, rare: dict[int, tuple[int, int]]):
        self.total, self.distinct = total, distinct
        self.numbers = {word: ENDINGS + n for n, (word, _) in enumerate(frequent)}
        self.counts = np.concatenate((np.zeros(ENDINGS), [n for _, n in frequent]))
        # Rare words of one ending share its probability by their counts, and leave some to unseen ones.
        self.room = np.array([rare.get(n, (0, 0))[0] + 0.5 * (rare.get(n, (0, 0))[1] + 1) for n in range(ENDINGS)])
        shares = np.concatenate((self.room, self.counts[ENDINGS:]))
        self.shares = shares / shares.sum()

    def classes(self, words: list[bytes]) -> np.ndarray:
        """Class numbers of a text's words and its end."""
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        for at in np.flatnonzero(found < 0).tolist():
            found[at] = ending_class(words[at])
        return np.append(found, self.numbers.get(END, ending_class(END)))


def read_vocabulary(counts: DataFrame, most: int) -> Vocabulary:
    """Keep the words above the lowest count (8 or more) that at most `most` words reach."""
    levels = sorted(((n, words) for n, words in counts.groupBy("n").agg(F.count("*")).toLocalIterator()), reverse=True)
    total, distinct = sum(n * words for n, words in levels), sum(words for _, words in levels)
    kept, least = 0, (levels[0][0] + 1 if levels else 1)
    for n, words in levels:
        if kept + words > most or n < LEAST_COUNT:
            break
        kept, least = kept + words, n
    frequent = [(word.encode(), n) for word, n in counts.where(F.col("n") >= least).collect()]
    ending = F.crc32(F.substring(F.col("word").cast("binary"), -3, 3)) % ENDINGS
    rare = counts.where(F.col("n") < least).groupBy(ending.alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("v"))
    return Vocabulary(sorted(frequent), total, distinct, {row.c: (row.n, row.v) for row in rare.collect()})


def _groups(texts: list[np.ndarray]) -> Iterator[list[int]]:
    """Positions of texts of similar length, a bounded number of tokens at once."""
    group, tokens = [], 0
    for at in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if group and tokens + len(texts[at]) > TOKENS_AT_ONCE:
            yield group
            group, tokens = [], 0
        group.append(at)
        tokens += len(texts[at])
    if group:
        yield group


def _first_model(vocabulary: Vocabulary, texts: list[np.ndarray], rounds: int = 12, seed: int = 11) -> HiddenMarkovModel:
    """A model fitted to a few texts, from random emissions and states that rarely change."""
    random, classes = np.random.default_rng(seed), len(vocabulary.shares)
    emits = vocabulary.shares[:, None] * np.exp(random.normal(0, 1, (classes, STATES)))
    moves = np.full((STATES, STATES), 0.05 / (STATES - 1))
    np.fill_diagonal(moves, 0.95)
    model = HiddenMarkovModel(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=0))
    for _ in range(rounds if texts else 0):
        totals = Expectations(classes)
        for group in _groups(texts):
            model.expect(Sequences([texts[at] for at in group]), totals)
        model = totals.model(vocabulary.shares)
    return model


def _refine(docs: DataFrame, vocabulary, model: HiddenMarkovModel, text: str) -> HiddenMarkovModel:
    """One Baum-Welch round over all documents: partitions count, sums are added up by Spark."""
    context, classes = docs.sparkSession.sparkContext, len(model.emits)
    shared = context.broadcast(model)
    names = [f"s{state}" for state in range(STATES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Expectations(classes)
        for batch in batches:
            texts = [vocabulary.value.classes(spaced_words(value)) for value in text_bytes(batch.column(0))]
            for group in _groups(texts):
                shared.value.expect(Sequences([texts[at] for at in group]), totals)
        rows = np.concatenate((totals.emits, totals.moves, totals.start[None]))
        used = np.flatnonzero(rows.any(axis=1))
        columns = [pa.array(used), *(pa.array(rows[used, state]) for state in range(STATES))]
        yield pa.RecordBatch.from_arrays(columns, ["row", *names])

    counted = docs.select(text).mapInArrow(run, "row long, " + ", ".join(f"{name} double" for name in names))
    rows = np.zeros((classes + STATES + 1, STATES))
    for row, *sums in counted.groupBy("row").agg(*(F.sum(name) for name in names)).toLocalIterator():
        rows[row] = sums
    totals = Expectations(classes)
    totals.emits, totals.moves, totals.start = rows[:classes], rows[classes:-1], rows[-1]
    return totals.model(vocabulary.value.shares)


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    frequent_words: int = 150_000,
    rounds: int = 2,
    first_texts: int = 1500,
    text: str = "text",
) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to each document.

    Tokens are the words between white space, with A-Z in lower case, and one end. score is the
    log10 likelihood of the tokens under a hidden Markov model. Each of up to `frequent_words`
    words (seen 8 times or more) is emitted by itself; a rarer one through the class of its ending, with its own share
    of that class. The model starts from about `first_texts` training texts and is then refined
    by Baum-Welch `rounds` times over all training texts. base_score is the log10 likelihood
    under smoothed word frequencies alone.

    Counts of all words stay distributed: frequent words are shared with the tasks, and the
    others of each document are joined with their counts. Null and empty texts have only the
    end token; repeated rows are scored each time; without training texts every word is
    unseen. Existing columns of the added names are replaced.
    """
    context = docs.sparkSession.sparkContext
    training = training.select(text)
    counts = materialize(word_counts(training, text))
    words = read_vocabulary(counts, frequent_words)
    vocabulary = context.broadcast(words)
    usable = training.where(F.octet_length(text) < 20_000).withColumn("all", F.lit(1))
    sample = bounded_sample(usable, "all", text, first_texts).select(text).collect()
    model = _first_model(words, [words.classes(spaced_words(row[0].encode())) for row in sorted(sample)])
    for _ in range(rounds if words.total else 0):
        model = _refine(training, vocabulary, model, text)
    shared = context.broadcast(model)
    all_room = words.total + 0.5 * (words.distinct + 1)

    def make():
        vocabulary_, model_ = vocabulary.value, shared.value
        base = np.log10((vocabulary_.counts + 0.5) / all_room)

        def run(texts: pa.Array) -> pa.Array:
            split = [spaced_words(value) for value in text_bytes(texts)]
            classes = [vocabulary_.classes(words) for words in split]
            scores = np.zeros(len(split))
            for group in _groups(classes):
                scores[group] = model_.forward(Sequences([classes[at] for at in group]))
            known = [int((found >= ENDINGS).sum()) for found in classes]
            sums = [float(base[found[found >= ENDINGS]].sum()) for found in classes]
            rare = []
            for words_, found in zip(split, classes):
                words_.append(END)
                rare.append(Counter(words_[at] for at in np.flatnonzero(found < ENDINGS).tolist()))
            entries = pa.StructArray.from_arrays(
                [
                    pa.array([word for row in rare for word in row], pa.binary()).cast(pa.string()),
                    pa.array([n for row in rare for n in row.values()], pa.int64()),
                ],
                ["word", "n"],
            )
            ends = np.concatenate(([0], np.cumsum([len(row) for row in rare], dtype=np.int64)))
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)
            return pa.StructArray.from_arrays(
                [pa.array(map(len, classes), pa.int64()), pa.array(known, pa.int64()), pa.array(sums), pa.array(scores), rare],
                ["n_tokens", "known", "base", "score", "rare"],
            )

        return run

    kind = "n_tokens long, known long, base double, score double, rare array<struct<word:string,n:bigint>>"
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    row = F.struct(*(docs[c] for c in docs.columns if c not in added))
    scored = materialize(docs.select(F.monotonically_increasing_id().alias("id"), row.alias("row"), arrow_column(make, kind)(F.col(text)).alias("s")))
    room = F.array(*(F.lit(float(size)) for size in words.room))
    ending = (F.crc32(F.substring(F.col("word").cast("binary"), -3, 3)) % ENDINGS).cast("int")
    seen = F.coalesce(counts["n"], F.lit(0))
    rare = (
        scored.select("id", F.explode("s.rare").alias("r"))
        .select("id", "r.word", F.col("r.n").alias("times"))
        .join(counts, "word", "left")
        .groupBy("id")
        .agg(
            F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("known"),
            F.sum(F.col("times") * F.log10((seen + 0.5) / all_room)).alias("base"),
            F.sum(F.col("times") * F.log10((seen + 0.5) / F.get(room, ending))).alias("share"),
        )
    )
    return scored.join(rare, "id", "left").select(
        "row.*",
        "s.n_tokens",
        (F.col("s.known") + F.coalesce(rare["known"], F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("s.base") + F.coalesce(rare["base"], F.lit(0.0))).alias("base_score"),
        (F.col("s.score") + F.coalesce("share", F.lit(0.0))).alias("score"),
    )
