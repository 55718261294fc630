"""The conversation trie against a plain one, on made-up chat turns with odd rows."""

import random
from collections import defaultdict

import pytest

from candleflow.llm import conversation_trie as module
from candleflow.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, size string, path string"


def table(spark, conversations):
    """Rows in random order, with extra columns whose names the operator uses itself."""
    rows = [(c, i, role, text, "s", "p") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        under = [out[(members[n][0], len(n))] for n in children]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        out[(members[node][0], len(node))] = (
            members[node[:-1]][0] if node else None,
            len(members[node]),
            len(children),
            sum(x[3] for x in under) or 1,
            own + sum(x[4] for x in under),
            ends[node],
        )
    return out


def found(trie):
    ends = defaultdict(list)
    for r in sorted(trie.ends.collect(), key=lambda r: r.members[0]):
        ends[r.conv_id, r.depth] += r.members
    rows = trie.nodes.collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, ends[r.conv_id, r.depth]) for r in rows}
    assert len(out) == len(rows)
    return out


def grown(rng, count):
    """Conversations that often continue an earlier one, a third of them copies of one conversation."""
    known = {}
    for c in range(count):
        if c % 3 == 2:
            known[c * 7] = known[0]
            continue
        start = known[rng.choice(list(known))] if known and rng.random() < 0.7 else []
        new = [(rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "é", "", None])) for _ in range(rng.randrange(1, 5))]
        known[c * 7] = start[: rng.randrange(len(start) + 1)] + new
    return known


@pytest.mark.parametrize("splitter_turns", [1000, 2])
def test_trie_matches_a_plain_one(spark, monkeypatch, splitter_turns):
    monkeypatch.setattr(module, "PART", 7)
    monkeypatch.setattr(module, "SPLITTER_TURNS", splitter_turns)
    conversations = grown(random.Random(splitter_turns), 300)
    assert found(conversation_trie(table(spark, conversations))) == plain(conversations)


def test_odd_conversations(spark):
    conversations = {
        1: [("user", "x"), ("user", "x")],
        2: [("user", None)],
        3: [(None, "userx")],
        4: [("", "userx"), ("user", "long " * 100_000)],
        5: [("user", "a")] * 900,
        6: [("user", "a")] * 901,
    }
    turns = table(spark, conversations)
    lost = spark.createDataFrame([(None, 1, "user", "no conversation", "s", "p")], SCHEMA)
    ids = spark.createDataFrame([(1,), (0,), (0,), (None,)], "conv_id bigint")
    assert found(conversation_trie(turns.unionAll(lost), ids)) == plain(conversations | {0: []})


def test_turns_without_numbers_come_first(spark):
    rows = [(1, 0, "user", "b", "", ""), (1, None, "user", "a", "", ""), (2, 0, "user", "a", "", "")]
    nodes = conversation_trie(spark.createDataFrame(rows, SCHEMA)).nodes
    assert {(r.conv_id, r.depth): r.n_convs for r in nodes.collect()} == {(1, 0): 2, (1, 1): 2, (1, 2): 1}


def test_no_conversations(spark):
    trie = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []
