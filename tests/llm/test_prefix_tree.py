"""The conversation trie against one built in memory."""

import random
from hashlib import sha256

import pytest

from quarry.llm import prefix_tree as trie


def plain_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = lambda node: sum(len(p) == len(node) + 1 and p[:len(node)] == node for p in members)
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        rows.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children(prefix), sum(not children(p) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("width", [2, 256])
def test_trie_against_memory(spark, monkeypatch, width):
    monkeypatch.setattr(trie, "WIDTH", width)  # small shards, so that totals pass through several
    monkeypatch.setattr(trie, "PIECE", 3)
    rng = random.Random(width)
    # made-up turns from few texts, so that many conversations share their first ones
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["é🙂", "ab", None])) for c in range(40) for t in range(rng.randint(1, 7))]
    rows += [(c, t, "user", "copy") for c in range(50, 75) for t in (None, 1, 2, 2)] + [(99, t, "a", str(t)) for t in range(30)] + [(None, 1, "user", "lost")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, depth int")
    conversations = {100: [], 101: []}
    for c, t, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(c, []).append((role or "", text or ""))
    silent = spark.createDataFrame([(100,), (101,), (101,), (5,)], "conv_id int")
    found = [tuple(r) for r in trie.prefix_tree(table, silent).collect()]
    assert sorted(found, key=lambda r: r[:2]) == plain_trie(conversations)


def test_one_silent_conversation_and_none(spark):
    table = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    nothing = sha256(b"7").hexdigest()
    assert [tuple(r) for r in trie.prefix_tree(table, spark.createDataFrame([(7,)], "conv_id bigint")).collect()] == [(7, 0, None, 1, 0, 1, 0, nothing)]
    assert trie.prefix_tree(table).isEmpty()
