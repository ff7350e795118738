"""Prefix trees and repair of conversations against plain versions. All conversations here are made up."""

import hashlib
import heapq
import itertools
import random

import numpy as np
import pytest

from impressa.llm import conversation_trie as trie
from impressa.llm.conversation_repair import END, GONE, conversation_text, read_edits, repair_conversations, suffix_node
from impressa.llm.parentheses import Parentheses

SCHEMA = "conv_id long, turn long, role string, text string, words string, path string"


def turns_of(conversations):
    return [(c, t, role, text, "x", None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


def test_parentheses_close_behind_the_last_child():
    draw = random.Random(2)
    for nodes in (1, 2, 40, 3000):
        for reach in (1, 3, 200):
            depths = [0]
            while len(depths) < nodes:
                depths.append(draw.randint(max(1, depths[-1] - reach), depths[-1] + 1))
            tree = Parentheses(np.array(depths))
            ends = [next((w for w in range(v + 1, nodes) if depths[w] <= depths[v]), nodes) for v in range(nodes)] if nodes < 100 else None
            got = np.arange(nodes) + (tree.find_close() - tree.opens + 1) // 2
            if ends:
                assert got.tolist() == ends
            assert got[0] == nodes and (tree.excess[tree.find_close()] == tree.excess[tree.opens] - 1).all()


def plain_trie(conversations):
    members = {}
    for c in sorted(conversations):
        turns = tuple((role or "", text or "") for role, text in conversations[c])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((c, len(turns)))
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in below)
        ends = ",".join(str(c) for c, length in inside if length == len(node))
        rows.append((
            inside[0][0], len(node), members[node[:-1]][0][0] if node else None, len(inside), sum(len(n) == len(node) + 1 for n in below), leaves, saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("shard_turns", [20, 250_000])
def test_trie(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(trie, "SHARD_PATHS", 4)
    monkeypatch.setattr(trie, "IDS_PER_ROW", 8)
    draw = random.Random(1)
    conversations = {c: [("user", "one two"), *(("assistant", draw.choice(["a b c", "d", ""])) for _ in range(draw.randint(0, 6)))] for c in range(90)}
    # Copies of one conversation, one without turns, missing values, and a long one.
    conversations |= {c: [("user", "same"), ("assistant", "answer")] for c in range(100, 150)}
    conversations |= {200: [], 201: [(None, None), ("user", None)], 202: [("user", f"turn {n}") for n in range(300)]}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = trie.conversation_trie(spark.createDataFrame(turns_of(conversations), SCHEMA), ids).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_trie(conversations)))


def test_cheapest_edits_of_every_short_signature():
    moves = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}

    def plain(signature):
        heap, done = [(0, "", 0, 0)], set()
        while True:
            cost, audit, at, q = heapq.heappop(heap)
            if at == len(signature) and q in (0, 3):
                return cost, audit
            if (at, q) in done:
                continue
            done.add((at, q))
            for role in moves[q].keys() & {"u", "a"}:
                heapq.heappush(heap, (cost + 5, audit + "I", at, moves[q][role]))
            if at < len(signature):
                letter, cut = signature[at].lower(), 5 * signature[at].isupper()
                heapq.heappush(heap, (cost + 2, audit + "D", at + 1, q))
                for role in moves[q] if letter != GONE else ():
                    if role == letter:
                        heapq.heappush(heap, (cost + cut, audit + "K", at + 1, moves[q][role]))
                    if role != "s":
                        heapq.heappush(heap, (cost + cut + 1, audit + "R", at + 1, moves[q][role]))

    for length in range(5):
        for signature in map("".join, itertools.product("suaxSUAX-", repeat=length)):
            nodes = [END]
            for letter in reversed(signature):
                nodes.append(suffix_node(letter, nodes[-1]))
            assert (nodes[-1][0][0], read_edits(signature, nodes)[0]) == plain(signature)


def test_repair(spark):
    conversations = {
        1: [("user", "Hello."), ("assistant", "Hi.")],
        2: [("system", "Be brief."), ("assistant", "Hello?"), ("assistant", "Hi! \n")],
        3: [("user", " \t"), (None, None)],
        4: [("user", "Why."), ("user", "Why."), ("assistant", "So.")],
        5: [("user", "cut off"), ("assistant", "Yes.")],
        6: [("user", "Go on.")] + [("assistant" if n % 2 else "user", f"{n}.") for n in range(1, 400)],
    }
    rows = turns_of(conversations) + [(7, None, "user", "First.", "x", None), (7, 5, "assistant", "Last.", "x", None), (7, 2, "user", "", "x", None)]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in repaired.withColumn("lines", conversation_text(repaired.repaired)).collect()}
    assert {c: (r.cost, r.audit) for c, r in got.items() if c != 6} == {1: (0, "KK"), 2: (1, "KRK"), 3: (4, "DD"), 4: (2, "KDK"), 5: (4, "DD"), 7: (2, "KDK")}
    assert got[2].lines == "system:Be brief.\nuser:Hello?\nassistant:Hi! \n" and got[3].lines == ""
    assert (got[6].cost, got[6].audit) == (0, "K" * 400)
    assert (got[4].duplicate, got[4].illegal, got[3].blank, got[5].truncated, got[7].gaps) == (1, 1, 2, 1, 2)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(empty).collect() == [] and repair_conversations(empty).collect() == []
