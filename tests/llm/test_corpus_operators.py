"""Corpus operators on small made-up rows, against brute-force versions and exact round trips."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from switchyard.llm import components as components_module
from switchyard.llm import near_duplicates as near_duplicates_module
from switchyard.llm.components import connected_components
from switchyard.llm.decontamination import TestSuffixes as Suffixes
from switchyard.llm.decontamination import benchmark_matches, decontaminate
from switchyard.llm.language import identify
from switchyard.llm.language_model import score_texts
from switchyard.llm.licenses import TEXT_PHRASES, license_text, scan_licenses
from switchyard.llm.near_duplicates import drop_near_duplicates, fingerprint_groups, fingerprint_links, near_duplicates, simhash
from switchyard.llm.neighbours import CentreGraph, nearest_neighbours
from switchyard.llm.packing import fill_bins, pack_documents, sequences
from switchyard.llm.text import ByteEncoder, ranks_file
from switchyard.llm.token_counts import token_counts
from switchyard.llm.toxicity import ToxicityModel
from switchyard.llm.url_filter import judge_urls
from switchyard.session import materialize

# Made-up texts: null, empty, spaces in runs, repeated rows and ids, capitals, and a long one.
TEXTS = [None, "", "  two  spaces \n", "One text", "One text", "é ñ ß!", "word " * 3000, "A b c d e f g h i j k l"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 7, text, "x", 1) for i, text in enumerate(TEXTS)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, matches string, n_words int")


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_documents(docs, capacity=64, keep_ids=True)
    rows = packed.orderBy("doc_id", "start").collect()
    joined = {r.sequence_id: bytes(r.ids) for r in sequences(packed).collect()}
    pieces = {}
    for r in rows:
        assert joined[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids)
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and r.offset + r.length <= 64
        pieces.setdefault(r.doc_id, []).append(bytes(r.ids))
    assert sum(map(len, joined.values())) == 4 * sum(r.length for r in rows)
    long = np.frombuffer(b"".join(pieces[6]), "<u4").tolist()
    assert long == tokenizer.encode(TEXTS[6], add_special_tokens=False).ids + [0]
    assert pack_documents(docs.limit(0)).count() == 0


def test_remembered_words_give_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, pick = ByteEncoder(ranks_file(None), remembered=3), random.Random(1)
    for _ in range(300):
        text = "".join(pick.choices(["a", "it's", " ", "\n", "7", "é", ".", "the", " "], k=12))
        assert np.frombuffer(encoder.ids(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_bins_hold_everything_once():
    counts = np.bincount([3, 3, 5, 7, 7, 7, 2, 10, 1], minlength=11)
    bins, used = fill_bins(counts, 10), np.zeros(11, int)
    for members, times in bins:
        assert sum(members) <= 10
        np.add.at(used, members, times)
    assert (used == counts).all()


def test_token_counts_match_truncating_every_text(docs):
    encoder = ByteEncoder(ranks_file(None))
    sizes = [len(encoder.ids((r.text or "").encode())) // 4 for r in docs.collect()]
    for r in token_counts(docs).collect():
        assert (r.documents, r.longer_documents) == (sizes.count(r.tokens), sum(s > r.tokens for s in sizes))
        assert r.truncated_tokens == sum(min(s, r.tokens) for s in sizes)


def test_benchmark_matches_are_the_longest_common_passages(spark, docs):
    items = spark.createDataFrame([(1, "x C D E F z"), (2, "one"), (None, "k l"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.text): r for r in benchmark_matches(docs, items, window=3).collect()}
    row = found[0, TEXTS[7]]
    assert [(m.item_id, m.item_word, m.doc_word, m.length) for m in row.matches] == [("1", 1, 2, 4), (None, 0, 10, 2)]
    assert row.n_words == 12 and row.n_hit == 6
    assert found[3, "One text"].matches[0].item_id == "2" and found[0, None].n_words == 0
    kept = decontaminate(docs, items, window=3)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert decontaminate(docs, items.limit(0)).count() == docs.count()


def test_repeated_words_match_without_all_pairs_of_places():
    # Made-up spam: one word over and over, in an item and in a document.
    block = Suffixes([("1", [b"spam"] * 2000), ("2", b"a b a b a b c".split())], window=4)
    rows = block.search([[b"spam"] * 300_000, b"x a b a b c".split()])
    spam, mixed = rows[rows[:, 0] == 0], rows[rows[:, 0] == 1]
    assert len(spam) == 299_997 and (spam[:, 1] == np.arange(299_997)).all()
    assert {word for _, word, _, _, length in mixed for word in range(word, word + length)} == {1, 2, 3, 4, 5}


def test_benchmark_hits_match_a_search_of_all_windows(spark):
    pick, rng = random.Random(12), lambda n: " ".join(pick.choices("abc", k=n))
    texts, items = [rng(pick.randint(0, 40)) for _ in range(80)], [rng(pick.randint(0, 12)) for _ in range(15)]
    found = benchmark_matches(
        spark.createDataFrame(list(enumerate(texts)), "id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), window=5).collect()
    for r in found:
        words, hit, names = r.text.split(), set(), set()
        for name, item in enumerate(map(str.split, items)):
            size = min(5, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ()
            places = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            hit |= {i + n for i in places for n in range(size)}
            names |= {str(name)} if places else set()
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(words), len(hit), names)


def test_crowded_fingerprints_are_grouped_like_all_pairs(spark):
    pick, base = random.Random(2), 0x1234567890ABCDEF
    prints = {base ^ sum(1 << b for b in pick.sample(range(64), pick.choice([1, 2, 3, 5]))) for _ in range(400)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "id long, fingerprint long")
    group = list(range(len(prints)))
    find = lambda i: i if group[i] == i else find(group[i])
    for a, b in itertools.combinations(range(len(prints)), 2):
        if bin((prints[a] ^ prints[b]) & (1 << 64) - 1).count("1") <= 2:
            x, y = sorted((find(a), find(b)))
            group[y] = x
    found = {r.fingerprint: r.group_first for r in fingerprint_groups(rows, "id").collect()}
    assert found == {p: find(i) for i, p in enumerate(prints)}


def test_simhash_and_one_document_of_each_group(docs):
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b", b"b c", b"c d")]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash(b"A b  c\nd", 2) & (1 << 64) - 1 == bits and simhash(b" ", 3) == 0
    assert near_duplicates(docs).where("fingerprint = 0").select("component_id").distinct().count() == 1
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where("text = 'One text'").count() == 1 and kept.where("coalesce(text, '') = ''").count() == 1


def test_looking_up_halves_of_fingerprints_broadcasts_none_of_them(spark, monkeypatch):
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(near_duplicates_module, "materialize", planned)
    prints = materialize(spark.createDataFrame([(0,), (3,), (1 << 40,), (-1,)], "fingerprint long"))
    links = {frozenset(link) for link in fingerprint_links(prints).collect()}
    assert links == {frozenset((0, 3)), frozenset((0, 1 << 40))}
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_grouping_near_duplicates_broadcasts_no_table(spark, monkeypatch):
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(near_duplicates_module, "materialize", planned)
    monkeypatch.setattr(components_module, "materialize", planned)
    # Made-up texts: equal fingerprints, and two that are one bit apart.
    monkeypatch.setattr(near_duplicates_module, "fingerprint", lambda shingle: lambda text: text.cast("long"))
    rows = [(5, "7"), (4, "7"), (3, "6"), (9, "-1")]
    found = planned(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {r.doc_id: r.component_id for r in found.collect()} == {5: 3, 4: 3, 3: 3, 9: 9}
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (40, 40)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {**dict.fromkeys(range(21), 0), 40: 40, 50: 40}


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("a.com/x", "block"), ("net/", "block")], "rule string, verdict string")
    urls = ["http://B.A.com/xy?z", "https://a.com/y", "https://ba.com/x", "a.com/x", None, "http://q.net", "http://q.net/"]
    found = judge_urls(spark.createDataFrame([(u, 1) for u in urls], "url string, path int"), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == dict(zip(urls, [
        ("a.com/x", "block"), ("com/", "allow"), ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("net/", "block")]))


def test_licence_places(docs, spark):
    texts = ["(the MIT License, mit license", "cc-by mit", "license", None, ""]
    found = scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[(p.label, p.word) for p in r.notices] for r in found] == [[("mit", 1), ("mit", 3)], [("cc-by", 0)], [], [], []]
    assert [r.n_words for r in found] == [5, 3, 1, 0, 0]


def test_whole_licence_texts(spark):
    # Each text as a comment below a made-up copyright line; then a sentence that licences share.
    texts = {name: "Copyright 2020 A. Nyone\n" + license_text(name).replace("\n", "\n * ") for name in TEXT_PHRASES}
    texts["none"] = "Permission is hereby granted, free of charge, to any person or organization. " * 3
    found = scan_licenses(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    assert {r.name: [p.label for p in r.matches] for r in found} == {name: [name] for name in TEXT_PHRASES} | {"none": []}


def test_neighbours_match_brute_force_and_skip_unusable_vectors(spark):
    x = np.random.default_rng(4).normal(size=(60, 4)).round(1).tolist()
    x[7] = x[8]
    rows = list(enumerate(x)) + [(60, None), (61, [0.0] * 4), (62, [1.0, None, 1.0, 1.0]), (63, [float("nan")] * 4)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    for q in (0, 20, 40):
        best = sorted((-round(float(np.dot(x[q], x[i])), 9), i) for i in range(60) if i != q)[:5]
        assert [r.vec_id for r in found.where(f"query_id = {q}").orderBy("rank").collect()] == [i for _, i in best]


def test_neighbours_are_exact_beyond_the_nearest_lists(spark):
    x = np.random.default_rng(9).normal(size=(40_000, 48)).round(3)
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x))})
    found = nearest_neighbours(spark.createDataFrame(table), F.col("vec_id") % 1000 == 0, k=20).collect()
    asked = np.arange(0, len(x), 1000)
    scores = x[asked] @ x.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {
        (q, rank + 1, other) for q, row in zip(asked.tolist(), best.tolist()) for rank, other in enumerate(row)
    }


@pytest.mark.parametrize("ratio", [1.0, 1.3, 9.0])
def test_centre_graph_finds_the_centres_within_a_ratio(ratio):
    draw, met, all_near = np.random.default_rng(11), 0, 0
    centres, points = draw.normal(size=(500, 8)), draw.normal(size=(40, 8))
    graph = CentreGraph(centres)
    for point, away in zip(points, graph.distances(points)):
        nodes, found = graph.within(point, ratio)
        near = set(np.nonzero(away <= ratio * found[0] + 1e-9)[0])
        assert set(nodes) <= near and (np.diff(found) >= 0).all()
        met, all_near = met + len(nodes), all_near + len(near)
    assert met >= 0.95 * all_near


def test_toxicity_reaches_unseen_spellings():
    # Made-up insult and filler words.
    pick = random.Random(5)
    fill = ["".join(pick.choices("aeilmnrst", k=6)) for _ in range(300)]
    texts = [" ".join(pick.choices(fill, k=40) + ([f"grumblo{end}"] if n % 2 else [])) for n, end in enumerate("abcdefgh" * 40)]
    score = ToxicityModel().fit([t.encode() for t in texts], np.arange(len(texts)) % 2).scorer()
    assert score(b"lines of text with grumblox inside") > 0.7 > 0.3 > score(" ".join(fill[:40]).encode())
    assert score(b"") == 0.0


def test_language_by_compression(spark):
    samples = {"en": b"the cat and the dog were in the house with their friends " * 9, "de": b"der hund und die katze waren mit ihren freunden im haus " * 9}
    texts = ["The dog and the cat", "Die Katze und der Hund", "12 !! ½ ² Ⅷ", None, ""]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(identify(samples)("text").alias("f")).select("f.*").collect()
    assert [r.lang for r in found] == ["en", "de", "und", "und", "und"] and not found[2].accepted


def test_likelihood_prefers_the_language_of_its_sentences(spark):
    # Made-up sentences of two vocabularies that never mix.
    pick = random.Random(6)
    texts = [" ".join(pick.choices(words.split(), k=30)) for words in ("a b c d e", "v w x y z") for _ in range(60)]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    found = score_texts(spark.createDataFrame([("a b c a b c",), ("a v b w c x",), (None,)], "text string"), train, rounds=1)
    same, mixed, empty = sorted(found.collect(), key=lambda r: (r.text is None, r.text))
    assert same.n_tokens == same.n_known == 7 and empty.n_tokens == 1 and same.train_tokens == 120 * 31
    assert same.score > mixed.score and abs(same.base_score - mixed.base_score) < 1
