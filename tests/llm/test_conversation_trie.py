"""The trie against one built turn by turn in plain Python, on made-up conversations."""

import random
from hashlib import sha256

from harbourline.llm import conversation_trie
from harbourline.llm.conversation_trie import prefix_trie


def expected(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for node, ids in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return found


def made_up_conversations(pick):
    """Invented turns; many conversations open alike, some are copies, some have no turn."""
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["hello", "hello ä𝄞", "", "1", "more text"]))
    opening = [turn() for _ in range(9)]
    found = {}
    for k in range(150):
        turns = opening[:pick.randrange(10)] + [turn() for _ in range(pick.randrange(4))]
        found[pick.randrange(10**6)] = found[pick.choice(list(found))] if k % 5 == 4 else turns
    return found | {-3: [], 12: opening, 9_000_000_000: [*opening, *[turn() for _ in range(3000)]], 5: []}


def rows_of(conversations):
    return [row for c, turns in conversations.items() for row in [(c, 0, None, None), *[(c, k, *t) for k, t in enumerate(turns, 1)]]]


SCHEMA = "conv_id long, place int, role string, text string"


def test_trie_equals_plain_one(spark):
    conversations = made_up_conversations(random.Random(4))
    del conversations[9_000_000_000]
    rows = rows_of(conversations) + [(None, 1, "user", "belongs to no conversation")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    order = lambda r: (r[1], r[0], str(r))
    assert sorted(map(tuple, found), key=order) == sorted(expected(conversations), key=order)


def test_one_shard_gives_the_same_nodes_as_many(spark):
    conversations = made_up_conversations(random.Random(5))
    table = spark.createDataFrame(rows_of(conversations), SCHEMA)
    whole = prefix_trie(table.coalesce(1)).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = prefix_trie(table).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(str, whole)) == sorted(map(str, parts))
    assert max(r["depth"] for r in whole) > 3000


def test_shards_end_at_conversations():
    shard = conversation_trie.Shard(0)
    for conv_id in (3, 8):
        shard.add(conv_id)
        shard.add_turn(b"a", 5)
    nodes = shard.nodes().to_pylist()
    assert [(n["depth"], n["n_convs"], n["after"], n["ends"]) for n in nodes] == [(0, 2, 2, None), (1, 2, 2, "3,8")]


def test_table_without_rows(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
