"""Enrichment of a fact stream from a changing dimension.

* ``latest_per_key``: fold a change feed into the latest row per key (no deletes).
* ``lookup_latest``: left equi-lookup of the latest rows, broadcast only when the
  dimension is proven small, with a shuffle join beyond that bound.
* ``as_of_lookup``: for every fact, the dimension version current at the fact's
  time, and optionally the version current ``grace_ms`` later (the answer a fact
  gets when it waits for a timer because its key was still unknown).

``as_of_lookup`` unions facts and versions, sorts them by time per key and takes
the greatest version in a range frame: ``(-inf, t]`` for the lookup at the fact's
time and ``(-inf, t + grace]`` for the retry, both in one window pass. To keep a
busy key off a single task, time is cut into buckets; each (key, bucket) gets a
carry row with the key's latest version from earlier buckets, and versions from
the first ``grace_ms`` of a bucket are copied into the bucket before it so that
its retries can see them. The dimension never has to fit in memory.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators import scan

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def latest_per_key(changes: DataFrame, key: str, order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """One row per key (null is one key): ``values`` and ``order`` of its greatest ``order``.

    A grouped ``max_by`` with map-side partial aggregation, so a key that changes
    constantly costs one row per map task in the shuffle.
    """
    order = list(order)
    payload = F.struct(*[F.col(c) for c in list(values) + order])
    rank = F.struct(*[F.col(c) for c in order])
    latest = changes.groupBy(key).agg(F.max_by(payload, rank).alias("__row"))
    return latest.select(key, *[F.col("__row")[c].alias(c) for c in list(values) + order])


def broadcast_if_bounded(dim: DataFrame, row_bound: int | None,
                         max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when ``row_bound`` (a proven upper bound on its
    rows) is within ``max_rows``; otherwise leave the join strategy to Spark."""
    if row_bound is not None and row_bound <= max_rows:
        return F.broadcast(dim)
    return dim


def lookup_latest(facts: DataFrame, dim: DataFrame, key: str, values: Sequence[str],
                  defaults: dict[str, object], row_bound: int | None = None,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  matched: str | None = None) -> DataFrame:
    """Left lookup of ``values`` by ``key`` (one ``dim`` row per key; null never matches).

    Unmatched facts get ``defaults``; a matched null stays null, since defaults
    apply on the match flag rather than on the value.
    """
    hit = "__hit"
    right = dim.where(F.col(key).isNotNull()).select(
        key, *[F.col(v).alias(f"__d_{v}") for v in values], F.lit(True).alias(hit))
    joined = facts.join(broadcast_if_bounded(right, row_bound, max_broadcast_rows), key, "left")
    found = F.col(hit).isNotNull()
    out = joined.select(*facts.columns, *[
        F.when(found, F.col(f"__d_{v}")).otherwise(F.lit(defaults[v])).alias(v) for v in values],
        found.alias(hit))
    if matched:
        return out.withColumnRenamed(hit, matched)
    return out.drop(hit)


def as_of_lookup(facts: DataFrame, dims: DataFrame, key: str, fact_time: str, dim_time: str,
                 dim_tiebreak: str, values: Sequence[str], grace_ms: int | None = None,
                 bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``now`` (and with ``grace_ms``, ``later``): struct of ``values`` of the version
    current at ``fact_time`` (and at ``fact_time + grace_ms``), or null when none is.

    The version current at t is the key's row with the greatest ``dim_time <= t``,
    ties to the greatest ``dim_tiebreak``. A null key never matches.
    """
    fact_cols = facts.columns
    version = F.struct(F.col(dim_time).alias("t"), F.col(dim_tiebreak).alias("tb"))
    value = F.struct(*[F.col(v) for v in values])
    d = dims.where(F.col(key).isNotNull()).select(
        F.col(key), F.col(dim_time).cast("bigint").alias("__t"), version.alias("__ver"),
        value.alias("__val"), F.lit(0).alias("__kind"))
    f = facts.select("*", F.col(fact_time).cast("bigint").alias("__t"), F.lit(1).alias("__kind"))
    rows = f.unionByName(d, allowMissingColumns=True)

    # Ranges wider than the grace, so that it reaches no further than the next range.
    lookahead = grace_ms or 0
    buckets = scan.plan_buckets(rows, "__t", bucket_rows, min_width=lookahead + 1)
    if buckets.count <= 1:
        parts: list[str] = [key]
    else:
        start = buckets.start(F.col("__b"))
        rows = rows.withColumn("__b", buckets.of(F.col("__t")))
        partial = rows.groupBy(key, "__b").agg(
            F.max_by("__val", "__ver").alias("__val"), F.max("__ver").alias("__ver"),
            F.max(F.col("__kind") == 1).alias("__has_fact"))
        earlier = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
        carry = (partial.select(key, "__b", "__has_fact",
                                F.max_by("__val", "__ver").over(earlier).alias("__val"),
                                F.max("__ver").over(earlier).alias("__ver"))
                 .where(F.col("__has_fact") & F.col("__ver").isNotNull())
                 .select(key, "__b", "__val", "__ver", (start - F.lit(1)).alias("__t"),
                         F.lit(2).alias("__kind")))
        pieces = [rows, carry]
        if lookahead:
            ahead = (rows.where((F.col("__kind") == 0) & (F.col("__b") > 0)
                                & (F.col("__t") - start <= F.lit(lookahead)))
                     .withColumn("__b", F.col("__b") - F.lit(1)))
            pieces.append(ahead)
        rows = pieces[0]
        for p in pieces[1:]:
            rows = rows.unionByName(p, allowMissingColumns=True)
        parts = [key, "__b"]

    base = Window.partitionBy(*parts).orderBy("__t")
    now = F.max_by("__val", "__ver").over(base.rangeBetween(Window.unboundedPreceding, 0))
    picked = [now.alias("now")]
    if grace_ms is not None:
        later = F.max_by("__val", "__ver").over(
            base.rangeBetween(Window.unboundedPreceding, int(grace_ms)))
        picked.append(later.alias("later"))
    return (rows.select(*fact_cols, "__kind", *picked)
            .where(F.col("__kind") == 1).drop("__kind"))


def with_defaults(found: Column, values: Sequence[str], defaults: dict[str, object]) -> list[Column]:
    """Fields of the struct ``found``, or ``defaults`` when it is null (no version)."""
    return [F.when(found.isNotNull(), found[v]).otherwise(F.lit(defaults[v])).alias(v)
            for v in values]
