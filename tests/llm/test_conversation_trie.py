"""The prefix trie against one built node by node. All turns are made up."""

import collections
import hashlib
import random
import zlib

from conftest import multiset
from pyspark.sql import functions as F

from clickflow.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
BASE, HEAD = lambda c: c - c % 5, lambda c: F.crc32(c.cast("string")) % 9


def plain_trie(rows):
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members = collections.defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt = own.get(c - c % 5, [])[:h] + own[c][h:]
        for d in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:d])].append((c, len(rebuilt)))
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    parents = {node[:-1] for node in members if node}
    for node, inside in members.items():
        if node:
            children[node[:-1]] += 1
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in parents
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    found = collections.Counter()
    for node, inside in members.items():
        ends = ",".join(str(c) for c, n in inside if n == len(node))
        found[(inside[0][0], len(node), members[node[:-1]][0][0] if node else None, len(inside), children[node],
               leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())] += 1
    return found


def made_up(seed, convs, longest=14, texts=("a", "bé", "漢字", "", None)):
    """Conversations with few different turns, so that many start alike; every sixth id is missing."""
    draw = random.Random(seed)
    return [(c, turn, draw.choice(["user", "assistant", None][: 1 + (turn > 3)]), draw.choice(texts), "x")
            for c in range(convs) if c % 6 != 5 for turn in range(draw.randint(1, longest))]


def test_trie_equals_one_built_node_by_node(spark):
    for seed, texts in enumerate([("a", "bé", "漢字", "", None), ("a",), tuple(map(str, range(50)))]):
        rows = made_up(seed, 150, texts=texts)
        found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), BASE, HEAD, 8)
        assert multiset(found.toPandas()) == plain_trie(rows)


def test_odd_turns(spark):
    """Null turns come first, ties and repeated rows count, rows without an id don't."""
    rows = [(3, None, "user", "first", "x"), (3, 1, "user", "b", "x"), (3, 1, "user", "b", "x"), (None, 0, "user", "lost", "x"),
            (7, 10**12, None, None, None), (7, -5, "user", "long " * 50_000, "x"), (10, 0, "", "", "x")]
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), BASE, HEAD, 8)
    assert multiset(found.toPandas()) == plain_trie(rows)
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA), BASE, HEAD, 8).isEmpty()


def test_many_equal_conversations_and_one_long_one(spark, monkeypatch):
    """Groups larger than a batch, and a conversation cut into ranges of its turns."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    ranges = conversation_trie.scan.plan_buckets
    monkeypatch.setattr(conversation_trie.scan, "plan_buckets", lambda df, order: ranges(df, order, bucket_rows=40))
    rows = [(5 * c, t, "user", "same", "x") for c in range(60) for t in range(2)]
    rows += [(401, t, "user", str(t % 3), "x") for t in range(400)]
    try:
        found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), BASE, HEAD, 8)
        assert multiset(found.toPandas()) == plain_trie(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_turns_that_share_a_hash_are_told_apart(spark, monkeypatch):
    """With the first seed, all turns get the same hashes."""
    hashed = conversation_trie._hashed
    monkeypatch.setattr(conversation_trie, "_hashed", lambda df, seed: hashed(df, seed) if seed else hashed(
        df, seed).withColumns({"u0": F.lit(1).cast("long"), "u1": F.lit(1).cast("long")}))
    rows = made_up(9, 40)
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), BASE, HEAD, 8)
    assert multiset(found.toPandas()) == plain_trie(rows)
