"""The trie of shared openings against one built turn by turn, on made-up chat turns."""

import hashlib
import random
import re

import pytest

from fleetlens.llm import prefixes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, n string"


def plain_trie(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}`` as the operator returns them."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    children = {node: sum(len(other) == len(node) + 1 for other in below[node]) for node in members}
    tokens = lambda node: len(WORDS.findall(node[-1][1])) if node else 0
    return sorted(
        (
            min(ids),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(ids),
            children[node],
            sum(not children[other] for other in below[node]),
            sum((len(members[other]) - 1) * tokens(other) for other in below[node]),
            hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def made_up_conversations():
    random.seed(5)
    turns = [("user", "hello there"), ("user", "hello  there"), ("assistant", "hello there"), ("", ""), ("user", "é\x1cü and more"), ("assistant", "a b c d e")]
    out = {i: [random.choice(turns[: 1 + i % 6]) for _ in range(random.choice([1, 2, 3, 4, 5, 8, 9, 13]))] for i in range(-3, 90)}
    opening = out[3] + turns
    out |= {5000 * i: opening for i in range(1, 40)}  # one conversation many times, its ids far apart
    out |= {300 + i: [*opening, turns[i % 4], turns[0]] for i in range(20)}
    out[400] = [turns[i % 5] for i in range(300)]
    out[401] = [*out[400][:150], turns[5], *out[400][:9]]
    return out


@pytest.mark.parametrize("block", [1, 4])
def test_trie_equals_one_built_turn_by_turn(spark, block):
    conversations = made_up_conversations()
    rows = [(i, place if place else None, role or None, text or None, 9, "x") for i, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    conversations[999_999] = []
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    random.shuffle(rows)
    found = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, block)
    key = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_trie(conversations), key=key)


def test_few_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefixes.prefix_trie(none).count() == 0
    only = prefixes.prefix_trie(none, spark.createDataFrame([(4,), (7,)], "conv_id bigint"))
    assert list(map(tuple, only.collect())) == plain_trie({4: [], 7: []})
    repeated = spark.createDataFrame([(1, 2, "user", "again", 0, ""), (1, 2, "user", "again", 0, "")], SCHEMA)
    assert sorted(row["depth"] for row in prefixes.prefix_trie(repeated).collect()) == [0, 1, 2]
