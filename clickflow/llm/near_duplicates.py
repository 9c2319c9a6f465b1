"""Group documents that are copies or near copies of each other.

Texts become sets of five-word shingles. One-permutation MinHash signatures put
similar sets in common buckets; in each bucket only pairs with its most central
member are compared, so a bucket of n texts gives n - 1 pairs, not n squared.
Where that leaves a bucket in several groups, pairs between them are found by their
rarest shingles, which misses none. All pairs are confirmed on the full sets, and
linked texts form components.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import components
from clickflow.llm.signatures import Shingles, Signer
from clickflow.llm.words import batches_of, by_batch, worker_tool

ROWS = 7
# How often sets that are just similar enough may miss each other in all buckets.
MISSES = 1e-6
BROADCAST_IDS = 1_000_000


def bands_for(percent: int) -> int:
    """How many buckets a set needs for MISSES at this similarity."""
    missed = 1 - (percent / 100) ** ROWS
    return math.ceil(math.log(MISSES) / math.log(missed)) if missed > 0 else 1


def _shingles() -> Shingles:
    return worker_tool("shingles", Shingles)


@functools.cache
def _signer(bands: int) -> Signer:
    return Signer(bands, ROWS)


def _long_array(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values.view(np.int64)))


def _sign(batch: pa.RecordBatch, bands: int) -> pa.RecordBatch:
    """Id, set size, two sums that identify the set, and its buckets."""
    shingles, signer = _shingles(), _signer(bands)
    sets = [shingles(text) for text in batch.column(1).to_pylist()]
    buckets = iter(signer([s for s in sets if len(s)]))
    rows = [next(buckets) if len(s) else np.zeros(0, np.int64) for s in sets]
    sums = [(s.sum(dtype=np.uint64), np.bitwise_xor.reduce(s * (s >> np.uint64(7)), initial=np.uint64(0))) for s in sets]
    keys = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(2), pa.array(map(len, sets), pa.int64()), pa.array(keys[:, 0]),
         pa.array(keys[:, 1]), _long_array(np.concatenate(rows), list(map(len, rows)))],
        ["id", "text_key", "n_shingles", "key1", "key2", "buckets"])


def _full_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = [_shingles()(text) for text in batch.column(1).to_pylist()]
    return pa.RecordBatch.from_arrays(
        [batch.column(0), _long_array(np.concatenate(sets), list(map(len, sets)))], ["id", "shingles"])


def _star_pairs(members: DataFrame) -> DataFrame:
    """Pairs of each bucket's most central member with its other members.

    ``members``: bucket, id, crowd, group. Members that are in the centre's group
    already need no comparison."""
    centre = members.groupBy("bucket").agg(F.max(F.struct("crowd", "id", "group")).alias("centre"))
    return (members.join(centre, "bucket").where(F.col("group") != F.col("centre.group"))
            .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct())


def _sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``shingles``, the full sets of the texts in ``ids``."""
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return by_batch(texts.join(wanted, "id", "left_semi").select("id", "text"), _full_sets,
                    f"id {texts.schema['id'].dataType.simpleString()}, shingles array<long>")


def _pairs_between_groups(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All pairs of members (``id``, ``group``) of different groups that can be similar enough.

    With shingles ordered from rare to frequent, two similar sets share one among the
    first of each: in the larger set among the share that may differ from the union, in
    the smaller among about half as many. Texts that have much of their own share none."""
    sets = _sets(texts, members.select("id")).select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = sets.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = (sets.join(common, "shingle").groupBy("id", "n")
               .agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
               .withColumn("own", F.col("n") - F.size("common")))
    reach, core = (F.floor(F.col("n") * (100 - percent) / F.lit(whole)) + 1 for whole in (100, 100 + percent))
    first = (ordered.select("id", "n", "own", core.alias("core"), F.posexplode(
                F.slice("common", 1, F.greatest(reach - F.col("own"), F.lit(0)).cast("int"))))
             .select("id", "n", "col.shingle", (F.col("own") + F.col("pos") < F.col("core")).alias("core"))
             .join(members, "id").checkpoint())
    # One of a pair is outside the shingle's largest group, so that group isn't paired with itself.
    largest = (first.groupBy("shingle", "group").agg(F.count("*").alias("rows")).groupBy("shingle")
               .agg(F.max(F.struct("rows", "group"))["group"].alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    b = first.join(largest, "shingle")
    a = b.where(F.col("group") != F.col("largest"))
    a, b = (side.select("shingle", *[F.col(c).alias(f"{name}_{c}") for c in ("id", "n", "core", "group")])
            for name, side in (("a", a), ("b", b)))
    possible = ((F.col("a_group") != F.col("b_group")) & F.when(F.col("a_n") <= F.col("b_n"), F.col("a_core")).otherwise(F.col("b_core"))
                & (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")))
    return (a.join(b, "shingle").where(possible)
            .select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct())


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    sets = _sets(texts, pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    first, second = (sets.select(F.col("id").alias(n), F.col("shingles").alias(f"of_{n}")) for n in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(first, "a").join(second, "b").select(
        "a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
    return both.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b").distinct()


def group_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``text_key`` (the text's hash), ``n_shingles``,
    ``component_id`` and ``kept``.

    Documents are linked when their shingle sets share at least ``percent`` of their
    union (80 or more). ``component_id`` is the smallest id reachable over links,
    ``kept`` marks that document. Texts without words, null or empty, link with
    nothing. Rows that share an id are grouped by their own texts. A row without an id
    stands alone and is kept, without a component."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    kind = docs.schema[id_col].dataType.simpleString()
    sign = functools.partial(_sign, bands=bands_for(percent))
    with batches_of(docs.sparkSession):
        signed = by_batch(texts, sign, f"id {kind}, text_key long, n_shingles long, key1 long, key2 long, "
                                       "buckets array<long>").checkpoint()
    # Equal sets are one class, compared once, however many copies it has.
    classes = (signed.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
               .groupBy("n_shingles", "key1", "key2").agg(F.min("id").alias("class"), F.first("buckets").alias("buckets")))
    rows = classes.select(F.col("class").alias("id"), F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = rows.join(shared, "bucket").checkpoint()
    crowds = shared.groupBy("id").agg(F.sum("size").alias("crowd"))
    members = shared.join(crowds, "id").select("bucket", "id", "crowd", F.col("id").alias("group")).checkpoint()

    pairs = _star_pairs(members).checkpoint()
    with batches_of(docs.sparkSession):
        links = _confirmed(pairs, texts, percent).checkpoint()
    groups = components(links)
    grouped = (members.drop("group").join(groups, F.col("id") == F.col("node"), "left")
               .select("bucket", "id", F.coalesce("component", "id").alias("group")))
    # In a bucket of two, the centre has met the other.
    divided = (grouped.groupBy("bucket").agg(F.count("*").alias("size"), F.min("group").alias("low"), F.max("group").alias("high"))
               .where("size > 2 AND low != high").select("bucket"))
    unsettled = grouped.join(divided, "bucket", "left_semi").select("id", "group").distinct().checkpoint()
    more = _confirmed(_pairs_between_groups(unsettled, texts, percent).checkpoint(), texts, percent)

    found = components(links.union(more))
    named = classes.drop("buckets").join(found, F.col("class") == F.col("node"), "left").select(
        "n_shingles", "key1", "key2", F.coalesce("component", "class").alias("component"))
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (signed.join(named, ["n_shingles", "key1", "key2"], "left")
            .select(F.col("id").alias(id_col), "text_key", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each group, the one with the
    smallest id. Columns are unchanged. Of rows that repeat both id and text one stays."""
    groups = group_near_duplicates(docs, percent, id_col, text_col).checkpoint()
    dropped = groups.where(~F.col("kept")).select(F.col(id_col).alias("dropped_id"), "text_key").distinct()
    if dropped.count() <= BROADCAST_IDS:
        dropped = F.broadcast(dropped)
    # Through their table, so that docs may have columns of these names.
    same = (docs[id_col] == dropped["dropped_id"]) & F.xxhash64(docs[text_col]).eqNullSafe(dropped["text_key"])
    left = docs.join(dropped, same, "left_anti")
    repeated = groups.where(F.col(id_col).isNotNull()).groupBy(id_col, "text_key").count().where("count > 1").limit(1).count()
    return left.dropDuplicates([id_col, text_col]) if repeated else left
