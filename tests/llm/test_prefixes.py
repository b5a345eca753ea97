"""The prefix trie of conversations against a direct count of every opening."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from floodlake.llm.prefixes import TernaryTree, median_order, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def openings(conversations):
    """Every opening of ``{id: [(role, text)]}`` with its figures, counted one by one."""
    members, ends = defaultdict(list), defaultdict(list)
    for number, turns in conversations.items():
        ends[tuple(turns)].append(number)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * words
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
    return {
        (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path], saved[path], digest(path))
        for path, ids in members.items()
    }


def rows_of(spark, conversations):
    rows = [(c, i, role, text, "d", "p") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def found(trie):
    rows = [tuple(r) for r in trie.select(COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


# Made-up chats: one opening that most share, one chat that many repeat, and one that begins many others.
CHATS = {i: [("user", "good morning to you"), ("assistant", f"answer {i % 7}"), ("user", "and then" * (i % 3))] for i in range(60)}
CHATS |= {i: [("user", "hi")] for i in range(60, 5000, 40)}
CHATS |= {i: [("user", f"turn {k}") for k in range(i - 5000)] for i in range(5001, 5030)}


@pytest.mark.parametrize("shard_turns", [1 << 17, 40, 3])
def test_equals_the_direct_count_however_it_is_cut(spark, shard_turns):
    assert found(prefix_trie(rows_of(spark, CHATS), shard_turns=shard_turns)) == openings(CHATS)


def test_conversations_without_turns_end_at_the_root(spark):
    ids = spark.createDataFrame([(7,), (9,), (12,), (9,), (None,)], "conv_id long")
    chats = {9: [("user", "a b")]}
    assert found(prefix_trie(rows_of(spark, chats), ids)) == openings(chats | {7: [], 12: []})


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, "x", "", ""), (1, 0, "user", None, "", ""), (1, 0, "user", None, "", ""), (None, 1, "user", "lost", "", "")]
    same = [(2, 5, "", "x", "", ""), (2, 6, "user", "", "", ""), (2, 7, "user", "", "", "")]
    trie = prefix_trie(spark.createDataFrame(rows + same, SCHEMA))
    chat = [("", "x"), ("user", ""), ("user", "")]
    assert found(trie) == openings({1: chat, 2: chat})


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_finds_what_it_holds():
    paths = [[a, b] for a in range(30) for b in range(a % 4)]
    tree = TernaryTree()
    nodes = {i: tree.insert(paths[i]) for i in median_order(len(paths))}
    assert sorted(nodes) == list(range(len(paths)))
    size = len(tree.key)
    assert all(tree.insert(paths[i]) == node for i, node in nodes.items()) and len(tree.key) == size
