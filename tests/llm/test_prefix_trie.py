"""The conversation trie against a plain one, over turns made up for the tests."""

import hashlib
from collections import defaultdict

from recordsync.llm.prefix_trie import prefix_trie
from recordsync.llm.tables import run_folder

SCHEMA = "conv_id long, turn long, role string, text string, depth string, part int"


def trie_of(spark, rows, conversations=None):
    turns = spark.createDataFrame([(*r, "other", 7) for r in rows], SCHEMA)
    if conversations is not None:
        conversations = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return {tuple(r)[:2]: tuple(r)[2:] for r in prefix_trie(turns, run_folder(spark, "t"), conversations).collect()}


def plain_trie(conversations: dict) -> dict:
    members, found = defaultdict(list), {}
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        leaves = [x for x in below if not any(len(y) > len(x) and y[:len(x)] == x for y in below)]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        found[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below), len(leaves),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest())
    return found


def test_nodes_match_a_plain_trie(spark):
    """Branches at every depth, copies, odd texts, and two conversations deep enough for bands of bands."""
    deep = [("user", f"t{k}") for k in range(300)]
    conversations = {
        -5: [("user", "hi"), ("bot", "é\U0001F600")], 2: [("user", "hi"), ("bot", "é\U0001F600")], 3: [("user", "hi")], 4: [("user", "hi"), ("bot", "x")],
        10: [("user", ""), ("", "user")], 11: [("", "user"), ("user", "")], 12: [("user", "hi")] * 4, 20: deep, 21: deep[:290] + [("bot", "end")],
        22: deep[:17] + [("bot", "a" * 100_000)], **{k: [("user", "hi"), ("bot", "same")] for k in range(100, 160)}}
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    assert trie_of(spark, rows[::-1]) == plain_trie(conversations)


def test_odd_turns(spark):
    """Null turns come first, null roles and texts are empty, turns without a conversation count nowhere, 9 has no turn."""
    rows = [(1, 5, "user", "b"), (1, None, None, None), (2, 0, "", ""), (None, 0, "user", "b"), (2, 0, "", "")]
    assert trie_of(spark, rows, [1, 9, None]) == plain_trie({1: [("", ""), ("user", "b")], 2: [("", ""), ("", "")], 9: []})
    assert trie_of(spark, []) == {}
    assert trie_of(spark, [], [4]) == plain_trie({4: []})
