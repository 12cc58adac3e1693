"""The conversation trie against a direct count of every opening."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from harborcast.llm.queries import trie_digests
from harborcast.llm.turn_trie import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def direct(convs):
    members, ended = defaultdict(list), defaultdict(list)
    for c, turns in convs:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ended[turns].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
    ids = lambda node: hashlib.sha256(",".join(map(str, sorted(ended[node]))).encode()).hexdigest()
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]), *below[n], ids(n)) for n in members)


@pytest.fixture(scope="module")
def convs():
    """Made-up chats: shared openings, copies, a turn that looks like two, long ones, null parts and none at all."""
    rng = random.Random(5)
    said = lambda d: ("user" if d % 2 == 0 else "assistant", " ".join(["ok"] * rng.randrange(4)) if rng.random() < 0.9 else None)
    out = [(i, [said(d) for d in range(rng.randrange(7))]) for i in range(400)]
    out += [(1000 - i, [("user", "hi there"), (None, "hello")]) for i in range(150)]
    out += [(2000, None), (2001, []), (-3, [("user", "hi")]), (2002, [("use", "rhi")]), (2003, [("", "")]), (2004, [(None, None)])]
    long = [("user", f"turn {i}") for i in range(300)]
    return out + [(3000, long), (3001, long[:250]), (3002, long + [("user", "more")]), (3003, long)]


@pytest.mark.parametrize("range_turns", [50, 1_000_000])
def test_trie_is_that_of_a_direct_count(spark, convs, range_turns):
    got = trie_digests(*conversation_trie(spark.createDataFrame(convs, SCHEMA), range_turns=range_turns))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert got.columns == names
    assert sorted(tuple(r) for r in got.fillna(-1).collect()) == direct(convs)


def test_no_conversations_and_null_ids(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and ends.collect() == []
    nodes, _ = conversation_trie(spark.createDataFrame([(None, [("user", "a b")]), (7, []), (7, [])], SCHEMA))
    assert sorted((r.depth, r.conv_id, r.parent_conv_id, r.n_convs) for r in nodes.collect()) == [(0, 7, None, 3), (1, None, 7, 1)]
