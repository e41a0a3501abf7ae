"""The conversation trie on made-up turns, against one built turn by turn."""

import random
from collections import defaultdict

import pytest

from switchyard.llm.prefix_trie import conversation_ends, conversation_steps, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def by_hand(conversations):
    """(depth, conv_id, parent, n_convs, n_children, n_leaves, saved_tokens) of every node, sorted."""
    members = defaultdict(list)
    for c, said in sorted(conversations.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    below = lambda node: [n for n in members if n[: len(node)] == node]
    children = lambda node: sum(len(n) == len(node) + 1 for n in below(node))
    saved = lambda node: sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n)
    return sorted(
        (len(n), c[0], members[n[:-1]][0] if n else -1, len(c), children(n), sum(not children(x) for x in below(n)), saved(n))
        for n, c in members.items()
    )


@pytest.fixture(scope="module")
def conversations():
    # Few different turns, so that beginnings, whole conversations and turns repeat; one is long.
    pick = random.Random(7)
    said = [("user", "one two"), ("user", "one"), ("assistant", "a b  c"), ("", "")]
    found = {c: pick.choices(said, k=pick.randint(0, 4)) for c in range(60)}
    return found | {60: [said[0], said[2]] * 20, 61: [said[0], said[2]] * 18 + [said[3]]}


def test_trie_matches_one_built_by_hand(spark, conversations):
    # Turn numbers lie far apart, so that long conversations consist of many blocks; empty texts are null.
    rows = [(c, 1000 * n if n else None, r or None, t or None, 7) for c, said in conversations.items() for n, (r, t) in enumerate(said)]
    rows += [(None, 0, "user", "nobody's", 7), (99, 0, "user", "not listed", 7)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3, None]], "conv_id long")
    steps = conversation_steps(turns, ids)
    found = prefix_trie(steps, conversation_ends(steps)).drop("a", "b").fillna(-1).collect()
    assert sorted(tuple(r) for r in found) == by_hand(conversations)


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], SCHEMA)
    steps = conversation_steps(turns, turns)
    assert prefix_trie(steps, conversation_ends(steps)).count() == 0
