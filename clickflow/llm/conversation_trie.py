"""A prefix trie over conversations that are rebuilt from parts of others.

A rebuilt conversation is the head of a base conversation followed by its own later
turns. Its texts are never put together: a turn stands for itself by two 64-bit
hashes, and a sequence of turns has a fingerprint that composes. That of turns
t1, t2, ... is the sum of t_i * B^i modulo a prime, for three bases B, so the
fingerprint of head plus suffix follows from running sums over the original turns.

Equal fingerprints at equal depth make a node. The hashes stored with a node's members
show that all end in the same turn, and the texts behind the hashes that a hash stands
for one turn only; as this holds at every depth, members agree turn by turn. Should
either fail, the trie is built again with other hashes.

What a node needs from its subtree is summed over its members instead: every node
belongs to its smallest member, a conversation owns the lower end of its path, and
what lies above is shared. So no row is repeated for its ancestors.

Frequent turns and long conversations make hot keys. Aggregates combine rows before
their shuffle, positions are counted over ranges of turns, and the joins leave it to
adaptive execution to split a hot key (``spark.sql.adaptive.skewJoin``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators import scan
from clickflow.session import work_path

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 48_271, 1_597_334_677)
# A node: the fingerprint of its turns, and how many they are.
KEY = ["f0", "f1", "f2", "depth"]
SEEDS = 8


def _power(base: int, exponent: Column) -> Column:
    """``base`` to a column's power, modulo the prime, by squaring."""
    result = F.lit(1).cast("long")
    for bit in range(31):
        factor = F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, pow(base, 1 << bit, PRIME)).otherwise(1)
        result = result * factor % PRIME
    return result


def _terms(position: Column) -> list[Column]:
    """What a turn adds to the three sums of its sequence at a position."""
    parts = [F.col("u0").bitwiseAND(F.lit(PRIME)), F.shiftrightunsigned("u0", 33), F.col("u1").bitwiseAND(F.lit(PRIME))]
    return [part % PRIME * _power(base, position) % PRIME for part, base in zip(parts, BASES)]


def _hashed(conversations: DataFrame, seed: int) -> DataFrame:
    """Turns with two hashes of role and text; a missing role or text is empty."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        role.alias("role"), text.alias("text"),
        *[F.xxhash64(F.lit(2 * seed + i), role, text).alias(f"u{i}") for i in range(2)])


def _with_running_sums(turns: DataFrame) -> DataFrame:
    """Each turn's position in its conversation, with the fingerprint and the bytes of
    all turns up to it. Turns that tie are ordered by their hashes."""
    turns = turns.select("conv_id", "turn", "u0", "u1", F.octet_length("text").cast("long").alias("bytes"))
    ranges = scan.plan_buckets(turns, "turn")
    placed = scan.running(turns, ["conv_id"], ["turn", "u0", "u1"], [scan.count("position")], buckets=ranges)
    placed = placed.select("*", *[t.alias(f"t{i}") for i, t in enumerate(_terms(F.col("position")))])
    summed = scan.running(placed, ["conv_id"], ["turn", "position"],
                          [*[scan.total(f"t{i}", f"s{i}") for i in range(3)], scan.total("bytes", "through")],
                          buckets=ranges)
    return summed.select("conv_id", "position", "u0", "u1", "bytes", "through",
                         *[(F.col(f"s{i}") % PRIME).alias(f"s{i}") for i in range(3)])


def _rebuilt(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per rebuilt conversation and depth, the root included: the node it
    passes, its length and bytes, the bytes before the last turn, and that turn's hashes."""
    entry = F.struct("position", "s0", "s1", "s2", "bytes", "through", "u0", "u1")
    start = F.sort_array(F.collect_list(F.when(F.col("position") <= longest_head, entry)))
    convs = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"), F.max("through").alias("bytes"), start.alias("start"))
    bases = convs.select(F.col("conv_id").alias("base_id"), F.col("start").alias("head"))
    # The sums at a place in the first turns; none before the first.
    at = lambda entries, place, field: F.coalesce(F.try_element_at(entries, F.nullif(place, F.lit(0)))[field], F.lit(0))
    cut = F.least("head_turns", "n").cast("int")
    taken = F.coalesce(F.size("head"), F.lit(0))
    convs = (convs.withColumn("head_turns", head.cast("int")).withColumn("base_id", base)
             .join(bases, "base_id", "left")
             .withColumn("head", F.slice(F.coalesce("head", F.array().cast(convs.schema["start"].dataType)),
                                         F.lit(1), F.col("head_turns")))
             .withColumn("taken", taken)
             .select("conv_id", "head_turns", "taken", "head",
                     (F.col("taken") + F.greatest(F.col("n") - F.col("head_turns"), F.lit(0))).alias("length"),
                     *[at("head", F.col("taken"), f"s{i}").alias(f"h{i}") for i in range(3)],
                     *[at("start", cut, f"s{i}").alias(f"o{i}") for i in range(3)],
                     # Bytes that the change of head adds to all later running sums.
                     (at("head", F.col("taken"), "through") - at("start", cut, "through")).alias("more"), "bytes")
             .withColumn("total", F.col("bytes") + F.col("more")))
    shared = ["conv_id", "length", "total"]
    zero = F.struct(F.lit(0).alias("position"), *[F.lit(0).alias(c) for c in ("s0", "s1", "s2", "bytes", "through", "u0", "u1")])
    heads = convs.select(*shared, F.explode(F.concat(F.array(zero), "head")).alias("e")).select(
        *shared, F.col("e.position").alias("depth"), *[F.col(f"e.s{i}").alias(f"f{i}") for i in range(3)],
        (F.col("e.through") - F.col("e.bytes")).alias("before"), "e.u0", "e.u1")
    # A suffix moves up where the base has too few turns: its sums are divided by B for each place.
    moved = F.col("head_turns") - F.col("taken") + 1
    back = [F.element_at(F.array(*[F.lit(pow(b, -k, PRIME)) for k in range(longest_head + 1)]), moved) for b in BASES]
    own = turns.join(convs.drop("bytes"), "conv_id").where(F.col("position") > F.col("head_turns")).select(
        *shared, (F.col("position") - F.col("head_turns") + F.col("taken")).alias("depth"),
        *[((F.col(f"h{i}") + F.pmod(F.col(f"s{i}") - F.col(f"o{i}"), F.lit(PRIME)) * back[i]) % PRIME).alias(f"f{i}")
          for i in range(3)],
        (F.col("through") - F.col("bytes") + F.col("more")).alias("before"), "u0", "u1")
    return heads.unionByName(own)


def _member_lists(paths: DataFrame) -> DataFrame:
    """Hash of the ids of the conversations that end at each node, in ascending order
    and joined by commas. Ids are joined piece by piece, in ranges, before a node's
    pieces meet in one task, which hashes them as they come and keeps none."""
    kinds = ", ".join(f"{k} long" for k in KEY)

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(len(KEY) + 1)))
            found = [(*key, ids[0], ",".join(map(str, ids))) for key, group in groupby(rows, key=lambda r: r[:-1])
                     if (ids := [r[-1] for r in group])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*KEY, "first", "ids"])

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_batch = lambda found: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*KEY, "ends_sha256"])
        node, digest = None, None
        for batch in batches:
            found = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*KEY, "ids"])):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            if found:
                yield as_batch(found)
        if node is not None:
            yield as_batch([(*node, digest.hexdigest())])

    ends = paths.where(F.col("depth") == F.col("length")).select(*KEY, "conv_id")
    pieces = (ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
              .mapInArrow(join_ids, f"{kinds}, first long, ids string"))
    return (pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first")
            .mapInArrow(hash_ids, f"{kinds}, ends_sha256 string"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _mistaken(turns: DataFrame, nodes: DataFrame) -> bool:
    """Whether one hash stands for two different turns, or a node for two sequences."""
    texts = turns.select("u0", "u1", "role", "text").distinct().groupBy("u0", "u1").count()
    return not (nodes.where(~F.col("same_end")).isEmpty() and texts.where(F.col("count") > 1).isEmpty())


def prefix_trie(conversations: DataFrame, base: Callable[[Column], Column], head: Callable[[Column], Column],
                longest_head: int) -> DataFrame:
    """The nodes of the trie of all rebuilt conversations.

    ``conversations`` has one row per turn: ``conv_id, turn, role, text``; others are
    ignored. Conversation c is rebuilt as the first ``head(c)`` turns of conversation
    ``base(c)``, all if it has fewer and none if it is missing, and its own turns after
    its first ``head(c)``. ``head`` is from 0 to ``longest_head``.

    A node is a distinct sequence of first turns: ``conv_id`` (its smallest member),
    ``depth``, ``parent_conv_id`` (that of the node above; null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its
    subtree, itself included), ``saved_tokens`` (UTF-8 bytes of turns that the subtree,
    the node included, stores once instead of once a member) and ``ends_sha256`` (hash of
    the ids of the members that end here, ascending and comma-joined).

    Turns are taken in order of ``turn``, null first; turns that tie in a fixed order of
    their own. A null role or text is an empty one. Rows without a ``conv_id`` are left
    out. Repeated rows are turns of their own. An empty table has no nodes."""
    for seed in range(SEEDS):
        turns = _hashed(conversations, seed)
        paths = _stored(_rebuilt(_with_running_sums(turns), base(F.col("conv_id")), head(F.col("conv_id")), longest_head),
                        "conversation-paths")
        nodes = _stored(paths.groupBy(*KEY).agg(
            F.min("conv_id").alias("conv_id"), F.min("before").alias("before"),
            (F.max("length") == F.col("depth")).alias("childless"),
            ((F.min("u0") == F.max("u0")) & (F.min("u1") == F.max("u1"))).alias("same_end")), "conversation-nodes")
        if not _mistaken(turns, nodes):
            break
    else:
        raise RuntimeError(f"turns or sequences of turns share a hash with {SEEDS} seeds")

    # A conversation's nodes are the lower end of its path; the bytes above them are shared.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.min("before").alias("shared"),
                                         F.max("childless").cast("int").alias("leaf"))
    shared = F.col("top").isNull() | (F.col("depth") < F.col("top"))
    spared = F.when(shared, F.coalesce("shared", "total") - F.col("before")).otherwise(0)
    child = (F.col("top") <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))
    counts = paths.join(owned, "conv_id", "left").groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if(child).alias("n_children"), F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(spared).alias("saved_tokens"), F.min("u0").alias("u0"), F.min("u1").alias("u1"))
    above = [F.pmod(F.col(f"f{i}") - t, F.lit(PRIME)).alias(f"p{i}") for i, t in enumerate(_terms(F.col("depth")))]
    parents = nodes.select(*[F.col(f"f{i}").alias(f"p{i}") for i in range(3)], (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (counts.join(_member_lists(paths), KEY, "left").select("*", *above)
            .join(parents, ["p0", "p1", "p2", "depth"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
