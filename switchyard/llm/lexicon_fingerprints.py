"""Document fingerprints from the terms that tell documents apart (I-Match)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.text import alphanumeric_words, arrow_column, text_bytes

SUBSETS = 32  # randomised lexicon subsets per fingerprint
# One odd multiplier per subset puts all terms into another random order.
MULTIPLIERS = np.random.default_rng(20).integers(0, 2**63, SUBSETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WHOLE, PART = 16, 8  # hex digits for the whole lexicon and for each subset


def term_hashes(text: bytes) -> np.ndarray:
    """The distinct terms of a text as sorted 64-bit hashes."""
    terms = set(alphanumeric_words(text))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))
    hashes.sort()
    return hashes


def lexicon(docs: DataFrame, text: str = "text", least_share: float = 0.001, most_share: float = 0.1) -> np.ndarray:
    """Hashes of the terms that occur in at least least_share and at most most_share of the documents.

    That is a band of inverse document frequency from log(1 / most_share) to log(1 / least_share). All
    documents are counted; null texts have no terms. However many documents there are, the lexicon
    has at most 1 / least_share times as many terms as a document has on average, so it fits into
    every task. An empty table gives an empty lexicon.
    """
    hashes = lambda texts: pa.array([term_hashes(t).view(np.int64) for t in text_bytes(texts)], pa.list_(pa.int64()))
    terms = docs.select(F.explode(arrow_column(lambda: hashes, "array<long>")(F.col(text))).alias("term"))
    total = docs.count()
    found = F.count("*").alias("found")
    kept = terms.groupBy("term").agg(found).where(F.col("found").between(least_share * total, most_share * total))
    return np.sort(kept.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def fingerprint(text: bytes, known: np.ndarray) -> str:
    """Hex digits: a hash of all the text's terms in the lexicon, then one for each subset of the lexicon.

    Each random order of the lexicon stands for nested subsets, each about half as large as the one
    before. The hash is that of the smallest subset in which the text has any term, so long and short
    texts both keep just one or two terms there, and a change elsewhere in the text leaves it as it is.
    """
    terms = term_hashes(text)
    if not len(terms):
        return "0" * (WHOLE + SUBSETS * PART)
    if len(known):
        inside = known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms
        terms = terms[inside] if inside.any() else terms
    ordered = np.multiply.outer(MULTIPLIERS, terms)
    size = np.frexp(ordered.min(axis=1).astype(np.float64))[1]  # the smallest subset: below 2 ** size
    # A sum over distinct terms is the same in any order, like a hash of the sorted terms.
    parts = np.where(ordered >> (size - 1).clip(0).astype(np.uint64)[:, None] <= 1, ordered, 0).sum(axis=1, dtype=np.uint64)
    return f"{xxhash.xxh64_hexdigest(terms.tobytes())}{parts.astype('>u4').tobytes().hex()}"


def fingerprints(known: np.ndarray):
    """A column function: the fingerprint of a text by a lexicon.

    Equal texts have equal fingerprints. Null texts and texts without words get zeros only; a text with
    none of the lexicon's terms is fingerprinted by all of its own.
    """
    return arrow_column(lambda: lambda texts: pa.array([fingerprint(t, known) for t in text_bytes(texts)], pa.string()), "string")


def likeness(a: Column, b: Column) -> Column:
    """The share of lexicon subsets on which two fingerprints agree: about the share of terms in common."""
    part = lambda print_, i: F.substr(print_, i * PART + WHOLE + 1, F.lit(PART))
    agreeing = F.filter(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: part(a, i) == part(b, i))
    return F.size(agreeing) / SUBSETS
