"""Licence notices and whole licence texts in documents, found by the position of their rarest words."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases whose words must stand consecutively, with the licence that they name.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases that name a licence.
KEY_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "reserved",
}
# Licences whose texts do not name them: phrases that each text must hold, in order. The texts
# are in license_texts.
TEXT_PHRASES = {
    "boost": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
        "solely in the form of machine executable object code",
    ),
    "bsd": (
        "redistribution and use in source and binary forms",
        "redistributions of source code must retain the above copyright notice",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    "cc0": (
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
        "should any part of the waiver for any reason be judged legally invalid",
    ),
    "isc": (
        "for any purpose with or without fee is hereby granted",
        "the above copyright notice and this permission notice appear in all copies",
        "disclaims all warranties with regard to this software",
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy",
        "to deal in the software without restriction",
        "this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "unlicense": (
        "free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software",
    ),
    "zlib": (
        "this software is provided as is without any express or implied warranty",
        "the origin of this software must not be misrepresented",
    ),
}
MARKS = 12  # rarest words of a licence text, half of which must stand at their places
DRIFT = 60  # words by which a place may differ, for added or missing lines
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_text(label: str) -> str:
    """The whole text of a licence of TEXT_PHRASES."""
    return (files(__package__) / "license_texts" / f"{label}.txt").read_text()


def word_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of words (an array column) each word of a small vocabulary occurs."""
    found = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    return dict(found.groupBy("word").count().collect())


def _starts(phrase: list[str], rarity: dict[str, float]) -> Column:
    """Where a phrase stands in words: from the places of its rarest word, kept where the next
    rarest stands at its own distance, then verified word by word."""
    by_rarity = sorted(range(len(phrase)), key=lambda at: (-rarity[phrase[at]], at))
    anchor = by_rarity[0]
    starts = f"transform(filter(rare, p -> p.word = '{phrase[anchor]}'), p -> p.at - {anchor})"
    agrees = " and ".join(f"get(words, s + {at}) = '{phrase[at]}'" for at in by_rarity[1:]) or "true"
    return F.expr(f"filter({starts}, s -> s >= 0 and {agrees})")


def _marks(words: list[str], rarity: dict[str, float]) -> dict[str, int]:
    """The rarest of the words that a licence text holds once, with their positions."""
    once = [word for word in dict.fromkeys(words) if words.count(word) == 1]
    return {word: words.index(word) for word in sorted(once, key=lambda w: -rarity[w])[:MARKS]}


def _text_starts(words: list[str], phrases: tuple[str, ...], marks: dict[str, int], rarity: dict[str, float]) -> Column:
    """Where the first phrase of a licence text stands, if the text's other phrases and at least
    half of its marks stand around it at their own distances."""
    joined = f" {' '.join(words)} "
    places = [joined[: joined.index(f" {phrase} ")].count(" ") for phrase in phrases]
    near = lambda place: lambda at: F.abs(at - place) <= DRIFT
    table = F.array(*(F.struct(F.lit(word).alias("word"), F.lit(at - places[0]).alias("at")) for word, at in marks.items()))

    def confirmed(start: Column) -> Column:
        stands = lambda mark: F.exists("rare", lambda r: (r["word"] == mark["word"]) & near(start + mark["at"])(r["at"]))
        agrees = F.size(F.filter(table, stands)) * 2 >= len(marks)
        for phrase, place in zip(phrases[1:], places[1:]):
            agrees = F.exists(_starts(phrase.split(), rarity), near(start + (place - places[0]))) & agrees
        return agrees

    return F.filter(_starts(phrases[0].split(), rarity), confirmed)


def _with(label: Column, word) -> Callable[[Column], Column]:
    """A function from a start to the struct of a label and its word number."""
    return lambda start: F.struct(label, word(start))


def scan_licenses(
    docs: DataFrame,
    notices: dict[str, str] | None = None,
    key_phrases: dict[str, str] | None = None,
    text_phrases: dict[str, tuple[str, ...]] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add n_words, notices (label and first word of each place), matches and score to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case. The
    licence words' document frequencies over the whole table decide which word of each phrase
    is its rarest. Only the places of these words are looked up in a document; each gives a
    possible start of the phrase, which its other words must confirm at their own positions,
    the rarer first. notices holds the places of the given notices, matches those of the
    further key phrases and of the whole licence texts of text_phrases. A licence text is found
    where all its phrases and half of its rarest words stand at their relative positions, give
    or take 60 words, so a phrase that several licences share decides nothing. score is 1 - 2^-places over both.

    Null and empty texts have no words and no places. Phrases are plain words separated by
    single spaces. Existing columns of the added names are replaced.
    """
    notices = NOTICES if notices is None else notices
    key_phrases = KEY_PHRASES if key_phrases is None else key_phrases
    text_phrases = TEXT_PHRASES if text_phrases is None else text_phrases
    texts = {label: re.sub(SEPARATORS, " ", license_text(label).lower()).split() for label in text_phrases}
    phrases = [*notices, *key_phrases, *(phrase for each in text_phrases.values() for phrase in each)]
    # A text that starts or ends with a separator gives an empty first or last element.
    split = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS)
    vocabulary = sorted({word for words in (*map(str.split, phrases), *texts.values()) for word in words})
    seen = word_frequencies(docs.select(split.alias("words")), vocabulary)
    rarity = {word: -math.log(1 + seen.get(word, 0)) for word in vocabulary}
    marks = {label: _marks(words, rarity) for label, words in texts.items()}
    anchors = {max(p.split(), key=lambda w: (rarity[w], -p.split().index(w))) for p in phrases}
    anchors = sorted(anchors.union(*marks.values()))
    listed = ", ".join(f"'{word}'" for word in anchors)
    rare = f"""case when arrays_overlap(words, array({listed}))
        then filter(transform(words, (w, i) -> struct(w as word, i as at)), p -> p.word in ({listed})) else array() end"""

    def places(starts: list[tuple[str, Column]]) -> Column:
        word = lambda start: (start - F.col("lead")).cast("long").alias("word")
        each = [F.transform(found, _with(F.lit(name).alias("label"), word)) for name, found in starts]
        return F.concat(*each) if each else F.array().cast("array<struct<label:string,word:bigint>>")

    named = lambda names: [(name, _starts(phrase.split(), rarity)) for phrase, name in names.items()]
    whole = [(label, _text_starts(texts[label], each, marks[label], rarity)) for label, each in text_phrases.items()]
    row = F.struct(*(docs[c] for c in docs.columns if c not in ("n_words", "notices", "matches", "score")))
    lead = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    tail = F.when(F.element_at("words", -1) == "", 1).otherwise(0)
    return (
        docs.select(row.alias("row"), split.alias("words"))
        .select("row", "words", F.expr(rare).alias("rare"), lead.alias("lead"), tail.alias("tail"))
        .select(
            "row.*",
            F.greatest(F.lit(0), F.size("words") - F.col("lead") - F.col("tail")).cast("long").alias("n_words"),
            places(named(notices)).alias("notices"),
            places(named(key_phrases) + whole).alias("matches"),
        )
        .withColumn("score", 1 - F.pow(F.lit(2.0), -(F.size("notices") + F.size("matches"))))
    )
