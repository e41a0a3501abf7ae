"""Document fingerprints on made-up texts."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from switchyard.llm.lexicon_fingerprints import fingerprints, lexicon, likeness, term_hashes


@pytest.fixture(scope="module")
def texts():
    # Made-up words: "every" is in all texts, w0 to w199 in several, and each text has a word of its own.
    pick = random.Random(8)
    return [" ".join(["every", f"own{n}", *pick.sample([f"w{i}" for i in range(200)], 60)]) for n in range(100)]


def test_lexicon_is_a_band_of_document_frequency(spark, texts):
    docs = spark.createDataFrame([(t, 1) for t in [*texts, None, ""]], "text string, term int")
    known = lexicon(docs, least_share=0.05, most_share=0.6)
    words = [w for t in texts for w in set(t.split())]
    expected = {xxhash.xxh64_intdigest(w) for w in set(words) if 5.1 <= words.count(w) <= 61.2}
    assert set(known.tolist()) == expected and (np.diff(known.astype(float)) > 0).all()
    assert len(lexicon(docs.limit(0))) == 0


def test_likeness_is_about_the_share_of_common_terms(spark, texts):
    known = np.sort(np.array([xxhash.xxh64_intdigest(f"w{i}") for i in range(200)], np.uint64))
    first = texts[0].split()
    pairs = {
        "same terms": (texts[0], "Every " + " ".join(reversed(first)) + " unknown"),
        "half": (" ".join(first[2:42]), " ".join(first[2:32] + texts[1].split()[2:12])),
        "other": (" ".join(f"w{i}" for i in range(100)), " ".join(f"w{i}" for i in range(100, 200))),
        "nothing": (None, " .,"),
        "nothing and something": ("", "w1"),
        "no known terms": ("plain words", "plain words"),
    }
    print_of = fingerprints(known)
    rows = spark.createDataFrame([(k, *v) for k, v in pairs.items()], "name string, a string, b string")
    found = {r.name: r.l for r in rows.select("name", print_of("a").alias("a"), print_of("b").alias("b")).select("name", likeness(F.col("a"), F.col("b")).alias("l")).collect()}
    assert found["same terms"] == found["nothing"] == found["no known terms"] == 1
    assert found["other"] == found["nothing and something"] == 0 and 0.2 < found["half"] < 0.85


def test_terms_are_distinct_and_in_lower_case():
    assert term_hashes("Ab ab, é".encode()).tolist() == sorted(map(xxhash.xxh64_intdigest, ("ab", "é")))
    assert len(term_hashes(b"")) == 0
