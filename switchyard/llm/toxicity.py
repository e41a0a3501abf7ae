"""Toxicity scores from subword embeddings, averaged over short windows into a linear softmax."""

from __future__ import annotations

from array import array
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.sampling import bounded_sample
from switchyard.llm.text import alphanumeric_words, arrow_column, text_bytes

NGRAMS = (3, 4, 5)
SEEN_IN = 4
DIMENSIONS = 8
WINDOW = 12
REMEMBERED_WORDS = 500_000


def subwords(word: bytes) -> list[str]:
    """A word with < and > at its ends, and its character n-grams."""
    marked = f"<{word.decode()}>"
    return [marked] + [marked[at : at + n] for n in NGRAMS for at in range(len(marked) - n + 1)]


class ToxicityModel:
    """Subword vectors whose average over a window of words feeds a softmax of two classes.

    A toxic document may hold a single toxic word among thousands, so a document is judged by
    its most toxic window. Vectors and softmax are trained jointly: first on random windows,
    then on the window of each document that scores highest at the time. Subwords in fewer
    than four training documents have no vector, as they would only memorise the texts.
    """

    def __init__(self):
        self.rows: dict[str, int] = {}
        self.vectors = np.zeros((1, DIMENSIONS), np.float32)  # the last row: subwords without a vector
        self.softmax = np.zeros((DIMENSIONS, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def subword_scores(self) -> np.ndarray:
        """What each subword adds to the toxic side, were it a whole window. As all is linear up
        to the softmax, averages of these equal the score of the averaged vectors."""
        return (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float64)

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 24, seed: int = 7) -> ToxicityModel:
        random, numbers = np.random.default_rng(seed), {}
        documents = [
            np.array([numbers.setdefault(word, len(numbers)) for word in alphanumeric_words(text)], np.int32)
            for text in texts
        ]
        used = np.array([len(words) > 0 for words in documents], bool)
        documents, labels = [d for d in documents if len(d)], np.asarray(labels, int)[used]
        if len(np.unique(labels)) < 2:
            return self
        in_documents = np.bincount(np.concatenate([np.unique(words) for words in documents])).tolist()
        seen: Counter = Counter()
        for word, n in zip(numbers, in_documents):
            for gram in set(subwords(word)):
                seen[gram] += n
        self.rows = {gram: row for row, gram in enumerate(g for g, n in seen.items() if n >= SEEN_IN)}
        none = len(self.rows)
        self.vectors = random.normal(0, 0.1, (none + 1, DIMENSIONS)).astype(np.float32)
        self.softmax = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
        bags = [array("i", map(self.rows.get, grams, repeat(none))) for grams in map(subwords, numbers)]
        sizes = np.fromiter(map(len, bags), np.int64, len(bags))
        flat, begin = np.frombuffer(b"".join(bags), np.int32), np.concatenate(([0], np.cumsum(sizes)[:-1]))
        weight = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
        squares = [np.full(none + 1, 1e-6, np.float32), np.full(self.softmax.shape, 1e-6, np.float32)]
        for epoch in range(epochs):
            scores = np.add.reduceat(self.subword_scores()[flat], begin) / sizes
            for batch in np.array_split(random.permutation(len(documents)), max(1, len(documents) // 128)):
                words, owner = [], []
                for nth, document in enumerate(batch):
                    ids = documents[document]
                    if epoch < 4:
                        at = int(random.integers(max(1, len(ids) - WINDOW + 1)))
                    else:
                        at = int(_window_means(scores[ids]).argmax())
                    words.append(ids[at : at + WINDOW])
                    owner.append(np.full(len(words[-1]), nth))
                words, owner = np.concatenate(words), np.concatenate(owner)
                self._step(words, owner, labels[batch], weight[batch], flat, begin, sizes, squares)
        return self

    def _step(self, words, owner, labels, weight, flat, begin, sizes, squares, rate=0.2) -> None:
        """One AdaGrad step on the cross-entropy of a batch of windows."""
        size = sizes[words]
        entry = np.repeat(begin[words] - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
        grams, window = flat[entry], np.repeat(owner, size)
        share = (1 / np.bincount(owner)[window] / np.repeat(size, size)).astype(np.float32)
        means = np.stack(
            [np.bincount(window, self.vectors[grams, d] * share, len(labels)) for d in range(DIMENSIONS)], axis=1
        )
        logits = means @ self.softmax + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error *= weight[:, None]
        back = (error @ self.softmax.T).astype(np.float32)
        slope = means.T @ error / len(labels)
        squares[1] += slope**2
        self.softmax -= (rate * slope / np.sqrt(squares[1])).astype(np.float32)
        self.bias -= (rate * error.mean(axis=0)).astype(np.float32)
        touched, place = np.unique(grams, return_inverse=True)
        change = np.stack([np.bincount(place, back[window, d] * share) for d in range(DIMENSIONS)], axis=1)
        squares[0][touched] += (change**2).mean(axis=1)
        self.vectors[touched] -= (rate * change / np.sqrt(squares[0][touched])[:, None]).astype(np.float32)
        self.vectors[-1] = 0

    def scorer(self):
        """A function from text to the probability that its most toxic window is toxic."""
        scores, bias = self.subword_scores().tolist(), float(self.bias[1] - self.bias[0])
        of_gram = {gram: scores[row] for gram, row in self.rows.items()}.get

        class Words(dict):
            def __missing__(self, word: bytes) -> float:
                grams = subwords(word)
                score = sum(map(of_gram, grams, repeat(0.0))) / len(grams)
                if len(self) < REMEMBERED_WORDS and len(word) <= 64:
                    self[word] = score
                return score

        known = Words()

        def score(text: bytes) -> float:
            words = alphanumeric_words(text)
            if not words:
                return 0.0
            best = _window_means(np.fromiter(map(known.__getitem__, words), float, len(words))).max()
            return float(1 / (1 + np.exp(-np.clip(best + bias, -50, 50))))

        return score


def _window_means(scores: np.ndarray) -> np.ndarray:
    """Means over all windows of WINDOW values (fewer values: one window)."""
    total = np.concatenate(([0.0], np.cumsum(scores)))
    width = min(WINDOW, len(scores))
    return (total[width:] - total[:-width]) / width


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 2500,
    longest: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on about `per_class` toxic and twice as many clean documents of at most `longest` bytes.

    Labels that are null or belong to no document are left out; if one document has several,
    toxic wins. With only one class, or none, every text with words scores 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(doc_id).agg(F.max(label).cast("int").alias("__toxic"))
    toxic = bounded_sample(known.where("__toxic = 1"), "__toxic", doc_id, per_class)
    chosen = toxic.unionByName(bounded_sample(known.where("__toxic = 0"), "__toxic", doc_id, 2 * per_class))
    rows = (
        docs.select(doc_id, text)
        .where(F.octet_length(text) <= longest)
        .join(F.broadcast(chosen), doc_id)  # about 3 * per_class ids
        .select(F.col(text), "__toxic")
        .collect()
    )
    rows.sort(key=lambda row: (row[0], row[1]))
    return ToxicityModel().fit([row[0].encode() for row in rows], np.array([row[1] for row in rows], int))


def toxicity(model: ToxicityModel, docs: DataFrame):
    """A column function: the toxicity of a text, from 0 to 1 (null or without words: 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        score = shared.value.scorer()
        return lambda texts: pa.array([score(text) for text in text_bytes(texts)], pa.float64())

    return arrow_column(make, "double")
