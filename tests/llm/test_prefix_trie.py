"""The prefix trie and its queue, against plain Python on made-up conversations."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from manchete.llm import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, block string, n_convs int"


def plain_nodes(rows) -> dict:
    """Every node of the trie by (least conversation, depth), by brute force."""
    said = defaultdict(list)
    for key, turn, role, text, *_ in rows:
        said[key].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {key: [t[2:] for t in sorted(found)] for key, found in said.items()}
    members, children, totals, nodes = defaultdict(list), defaultdict(list), {}, {}
    for key, found in turns.items():
        for depth in range(len(found) + 1):
            members[tuple(found[:depth])].append(key)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        keys = members[node]
        leaves = sum(totals[child][0] for child in children[node]) or 1
        saved = sum(totals[child][1] for child in children[node])
        totals[node] = leaves, saved + ((len(keys) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(key) for key in sorted(keys) if len(turns[key]) == len(node))
        nodes[min(keys), len(node)] = (
            min(members[node[:-1]]) if node else None, len(keys), len(children[node]), *totals[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return nodes


def nodes_of(rows, spark, **options) -> dict:
    table = spark.createDataFrame(rows, COLUMNS)
    turns = prefix_trie.ordered_turns(table)
    got = prefix_trie.trie_nodes(turns, table.select("conv_id").distinct(), **options).collect()
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in got}


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(8)
    # Made-up chat turns: few texts, so that many conversations begin alike.
    rows = [
        (int(key), turn, "user" if turn % 2 == 0 else "assistant", "x" * int(draw.integers(1, 4)), "b", 1)
        for key in range(60) for turn in range(int(draw.integers(1, 9)))
    ]
    rows += [(70, turn, "user", f"é{turn}", None, None) for turn in range(30)]
    rows += [(71, *row[1:]) for row in rows if row[0] == 70]
    return rows + [(80, None, None, None, None, None), (80, 0, None, "", "", 0), (3, 1, "user", "again", "", 0)]


@pytest.mark.parametrize("members", [4, 1_000])
def test_nodes_by_brute_force(spark, rows, members, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 7)
    assert nodes_of(rows, spark, shard_conversations=members) == plain_nodes(rows)


def test_without_conversations_there_are_no_nodes(spark):
    assert nodes_of([], spark) == {}
    assert nodes_of([(5, None, None, None, None, None)], spark) == plain_nodes([(5, None, None, None)])


def test_queue_returns_items_in_order_from_memory_and_files():
    draw, queue = np.random.default_rng(9), prefix_trie.SpillingQueue(limit=50)
    items = [(int(n), k) for k, n in enumerate(draw.integers(0, 90, 2_000))]
    for item in items[:1_500]:
        queue.push(item)
    first = [queue.pop() for _ in range(700)]
    assert first == sorted(items[:1_500])[:700] and queue.runs
    later = [item for item in items[1_500:] if item > first[-1]]
    for item in later:
        queue.push(item)
    rest = sorted(sorted(items[:1_500])[700:] + later)
    assert queue.first() == rest[0] and [queue.pop() for _ in rest] == rest and queue.first() is None
