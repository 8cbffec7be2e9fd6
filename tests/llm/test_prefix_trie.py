"""The prefix trie against a brute-force version; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from starloom.llm.prefix_trie import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows, parents = set(), {m[:-1] for m in members if m}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return rows


def _trie(spark, conversations):
    turns = [(c, t, role, text, "own") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string")
    return prefix_trie(df, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


def _rows(df) -> list[tuple]:
    return [tuple(r[c] for c in COLUMNS) for r in df.collect()]


def test_random_conversations(spark):
    chance = random.Random(3)
    conversations = {
        c * 40_000 - 70_000: [(chance.choice("ua"), chance.choice(["", "é", "long text"])) for _ in range(chance.randrange(6))] for c in range(120)
    }
    conversations |= {10**12: [("u", "x")] * 300, 10**12 + 1: [("u", "x")] * 280}  # cut into several pieces
    got = _rows(_trie(spark, conversations))
    assert len(got) == len(set(got)) and set(got) == brute_force(conversations)


@pytest.mark.parametrize("conversations", [{}, {5: []}, {5: [], 4: [("u", "a")]}, {1: [("u", "a")], 2: [("u", "a")], 3: [("u", "a"), ("a", "b")]}])
def test_few_conversations(spark, conversations):
    assert set(_rows(_trie(spark, conversations))) == (brute_force(conversations) if conversations else set())


def test_null_values_and_repeated_turns(spark):
    rows = [(1, None, None, None), (1, 0, "u", "a"), (1, 0, "u", "a"), (2, None, "", ""), (2, 7, "u", "a"), (None, 1, "u", "a")]
    got = _rows(prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert set(got) == brute_force({1: [("", ""), ("u", "a"), ("u", "a")], 2: [("", ""), ("u", "a")]})
