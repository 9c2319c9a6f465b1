"""Per-record running aggregates in arrival order, split so that no key is one task.

A running aggregate emits, for every row, the aggregate of its key's rows up to
and including that row in a given order: the form a keyed stream produces when it
answers every record. The obvious plan,
``agg.over(Window.partitionBy(key).orderBy(seq))``, puts every row of a key in one
task; a key that holds a third of the input then runs on one core.

``running`` instead cuts the order column into ranges ("buckets") and runs the
window per (key, bucket). What earlier buckets contribute comes from a small
per-(key, bucket) partial aggregate, folded over earlier buckets with a second
window, and enters each (key, bucket) as one extra "carry" row that sorts first.
The carry rows are unioned in, so no join is needed, and null keys behave as one
key exactly as in ``groupBy``. The window over the partials holds one row per
(key, bucket), so even the hottest key has only as many rows there as buckets.

The number of buckets follows the data size (``bucket_rows`` rows per bucket).
When everything fits one bucket the carry machinery is skipped and the plan is the
plain window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 4_000_000
# Without keys, one task sorts all rows of a range.
GLOBAL_BUCKET_ROWS = 1_000_000

_CARRY = "__carry"
_BUCKET = "__bucket"


@dataclass(frozen=True)
class Agg:
    """One running aggregate.

    kind is one of ``count`` (rows so far), ``sum``, ``min``, ``max`` (of the
    non-null values so far), ``first`` (the value on the key's first row, null
    kept), ``min_by`` / ``max_by`` (the fields of the row with the smallest or
    largest non-null value so far, the earliest winning ties).
    """

    kind: str
    name: str
    value: str | None = None
    fields: tuple[str, ...] = field(default_factory=tuple)


def count(name: str) -> Agg:
    return Agg("count", name)


def total(value: str, name: str) -> Agg:
    return Agg("sum", name, value)


def minimum(value: str, name: str) -> Agg:
    return Agg("min", name, value)


def maximum(value: str, name: str) -> Agg:
    return Agg("max", name, value)


def first(value: str, name: str) -> Agg:
    return Agg("first", name, value)


def min_by(value: str, fields: Sequence[str], name: str) -> Agg:
    return Agg("min_by", name, value, tuple(fields))


def max_by(value: str, fields: Sequence[str], name: str) -> Agg:
    return Agg("max_by", name, value, tuple(fields))


@dataclass(frozen=True)
class Buckets:
    """Contiguous ranges of an integer order column.

    ``pieces`` are stretches of the order, each with its first value, the width of
    its ranges and the numbers of its first and last range. The last one also takes
    what the width leaves over. Nulls belong to the first range.
    """

    pieces: tuple[tuple[int, int, int, int], ...]

    @property
    def count(self) -> int:
        return self.pieces[-1][3] + 1

    def _by_piece(self, value: Column, bound: int, result) -> Column:
        """``result`` of the last piece whose field ``bound`` is at most ``value``."""
        out = result(*self.pieces[0])
        for piece in self.pieces[1:]:
            out = F.when(value >= F.lit(piece[bound]), result(*piece)).otherwise(out)
        return out

    def of(self, order: Column) -> Column:
        """The number of the range that holds ``order``."""
        known = F.greatest(order.cast("bigint"), F.lit(self.pieces[0][0]).cast("bigint"))
        return self._by_piece(known, 0, lambda low, width, first, last: F.least(
            F.lit(first).cast("bigint") + F.call_function("div", known - F.lit(low), F.lit(width)),
            F.lit(last).cast("bigint")))

    def start(self, number: Column) -> Column:
        """The smallest order value of a range."""
        return self._by_piece(number, 2, lambda low, width, first, last: F.lit(low).cast("bigint")
                              + (number - F.lit(first)) * F.lit(width))


# Shares of the rows at which an order column is measured: close together at both
# ends, so that a few far outliers (a clock set years ahead) stretch no other range.
SHARES = (0.0, 0.0001, 0.001, 0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5,
          0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 0.999, 0.9999, 1.0)


@dataclass(frozen=True)
class OrderStats:
    """The order column's values at SHARES (none if it has no values) and the row count."""

    points: tuple[int, ...]
    rows: int


def order_stats_columns(order: str) -> list[Column]:
    """The aggregate columns behind ``OrderStats``, to fold into another aggregate."""
    return [F.percentile_approx(order, list(SHARES), 100_000).alias("q"),
            F.count(F.lit(1)).alias("n")]


def stats_from_row(row) -> OrderStats:
    """``OrderStats`` from a row holding the ``order_stats_columns``."""
    return OrderStats(tuple(int(q) for q in row["q"] or ()), row["n"] or 0)


def order_stats(df: DataFrame, order: str) -> OrderStats:
    """One single-row aggregate: a few numbers whatever the input size."""
    return stats_from_row(df.agg(*order_stats_columns(order)).first())


def plan_buckets(df: DataFrame, order: str, bucket_rows: int = DEFAULT_BUCKET_ROWS,
                 min_buckets: int = 1, stats: OrderStats | None = None,
                 min_width: int = 1) -> Buckets:
    """Choose buckets of about ``bucket_rows`` rows over ``order``, about ``min_buckets`` or more.

    Every stretch between two measured shares is cut evenly into as many ranges as
    its rows need; stretches with fewer rows than a range join the next one. No
    range but the last is narrower than ``min_width``.
    """
    stats = stats or order_stats(df, order)
    wanted = max(min_buckets, math.ceil(stats.rows / max(1, bucket_rows)))
    if not stats.points or wanted <= 1:
        return Buckets(((0, 1, 0, 0),))
    pieces, count, low, share = [], 0, stats.points[0], 0.0
    for i, end in enumerate(stats.points[1:], 1):
        last = i == len(SHARES) - 1
        end += last
        share += SHARES[i] - SHARES[i - 1]
        # The small allowance is for rounding in the sums of shares.
        if last or (end - low >= min_width and share * wanted > 0.999):
            ranges = max(1, min(math.ceil(share * wanted - 0.001), (end - low) // min_width))
            pieces.append((low, max(1, (end - low) // ranges), count, count + ranges - 1))
            count, low, share = count + ranges, end, 0.0
    return Buckets(tuple(pieces))


def _dealt(rows: DataFrame, buckets: Buckets, *columns: str) -> DataFrame:
    """``rows`` brought together by ``columns``, over at least as many tasks as there are
    ranges, so that no task's share grows with the input."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(buckets.count, *columns) if buckets.count > usual else rows


def _order_key(agg: Agg, order: Sequence[str]) -> Column:
    """Sort key of a row for min_by / max_by: value first, then arrival order.

    ``max_by`` negates the value (as bigint, so 32-bit extremes cannot overflow)
    so that both kinds become a minimum, where the smallest order wins ties.
    """
    v = F.col(agg.value).cast("bigint")
    lead = -v if agg.kind == "max_by" else v
    key = F.struct(lead.alias("v"), *[F.col(o).alias(f"o{i}") for i, o in enumerate(order)])
    return F.when(F.col(agg.value).isNotNull(), key)


def _window_value(agg: Agg, i: int, w: Window) -> Column:
    src = F.col(f"__in{i}")
    if agg.kind in ("count", "sum"):
        return F.sum(src).over(w)
    if agg.kind == "min":
        return F.min(src).over(w)
    if agg.kind == "max":
        return F.max(src).over(w)
    if agg.kind == "first":
        return F.first(src, ignorenulls=False).over(w)
    return F.min_by(F.col(f"__p{i}"), F.col(f"__k{i}")).over(w)


def _data_inputs(aggs: Sequence[Agg], order: Sequence[str]) -> list[Column]:
    cols = []
    for i, agg in enumerate(aggs):
        if agg.kind == "count":
            cols.append(F.lit(1).cast("bigint").alias(f"__in{i}"))
        elif agg.kind == "sum":
            cols.append(F.col(agg.value).cast("bigint").alias(f"__in{i}"))
        elif agg.kind in ("min", "max", "first"):
            cols.append(F.col(agg.value).alias(f"__in{i}"))
        else:
            cols.append(F.struct(*[F.col(f) for f in agg.fields]).alias(f"__p{i}"))
            cols.append(_order_key(agg, order).alias(f"__k{i}"))
    return cols


def _partials(aggs: Sequence[Agg], order: Sequence[str]) -> list[Column]:
    """Per-(key, bucket) aggregates of the data rows."""
    cols = []
    first_row = F.struct(*[F.col(o) for o in order])
    for i, agg in enumerate(aggs):
        src = F.col(f"__in{i}")
        if agg.kind in ("count", "sum"):
            cols.append(F.sum(src).alias(f"__in{i}"))
        elif agg.kind == "min":
            cols.append(F.min(src).alias(f"__in{i}"))
        elif agg.kind == "max":
            cols.append(F.max(src).alias(f"__in{i}"))
        elif agg.kind == "first":
            cols.append(F.min_by(src, first_row).alias(f"__in{i}"))
        else:
            cols.append(F.min_by(F.col(f"__p{i}"), F.col(f"__k{i}")).alias(f"__p{i}"))
            cols.append(F.min(F.col(f"__k{i}")).alias(f"__k{i}"))
    return cols


def _carries(aggs: Sequence[Agg], w: Window) -> list[Column]:
    """Fold of the partials of all earlier buckets of the same key."""
    cols = []
    for i, agg in enumerate(aggs):
        src = F.col(f"__in{i}")
        if agg.kind in ("count", "sum"):
            cols.append(F.sum(src).over(w).alias(f"__in{i}"))
        elif agg.kind == "min":
            cols.append(F.min(src).over(w).alias(f"__in{i}"))
        elif agg.kind == "max":
            cols.append(F.max(src).over(w).alias(f"__in{i}"))
        elif agg.kind == "first":
            cols.append(F.first(src, ignorenulls=False).over(w).alias(f"__in{i}"))
        else:
            cols.append(F.min_by(F.col(f"__p{i}"), F.col(f"__k{i}")).over(w).alias(f"__p{i}"))
            cols.append(F.min(F.col(f"__k{i}")).over(w).alias(f"__k{i}"))
    return cols


def _outputs(aggs: Sequence[Agg], values: dict[str, Column]) -> list[Column]:
    out = []
    for i, agg in enumerate(aggs):
        v = values[agg.name]
        if agg.kind in ("min_by", "max_by"):
            out.extend(v[f].alias(f"{agg.name}_{f}") for f in agg.fields)
        else:
            out.append(v.alias(agg.name))
    return out


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Sequence[Agg],
            bucket_rows: int = DEFAULT_BUCKET_ROWS, buckets: Buckets | None = None,
            min_buckets: int | None = None) -> DataFrame:
    """Add running aggregates to every row of ``df``.

    ``keys`` group the rows (null is one key; an empty list means one global
    group), ``order`` is the arrival order, its first column an integer. Rows
    that tie on ``order`` are taken in some fixed order. ``min_by``/``max_by``
    add one column per field, named ``<name>_<field>``; the others add ``name``.
    """
    keys, order = list(keys), list(order)
    base_cols = df.columns
    if buckets is None:
        if min_buckets is None:
            min_buckets = 1 if keys else df.sparkSession.sparkContext.defaultParallelism
        buckets = plan_buckets(df, order[0], bucket_rows, min_buckets)

    data = df.select("*", *_data_inputs(aggs, order))
    if buckets.count <= 1:
        w = (Window.partitionBy(*keys).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        values = {a.name: _window_value(a, i, w) for i, a in enumerate(aggs)}
        return data.select(*base_cols, *_outputs(aggs, values))

    data = data.withColumn(_BUCKET, buckets.of(F.col(order[0]))).withColumn(_CARRY, F.lit(False))
    parts = data.groupBy(*keys, _BUCKET).agg(*_partials(aggs, order))
    earlier = (Window.partitionBy(*keys).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (parts.select(*keys, _BUCKET, F.count(F.lit(1)).over(earlier).alias("__prev"),
                          *_carries(aggs, earlier))
             .where(F.col("__prev") > 0).drop("__prev")
             .withColumn(_CARRY, F.lit(True)))
    rows = _dealt(data.unionByName(carry, allowMissingColumns=True), buckets, *keys, _BUCKET)
    w = (Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_CARRY).desc(), *order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    values = {a.name: _window_value(a, i, w) for i, a in enumerate(aggs)}
    return (rows.select(*base_cols, _CARRY, *_outputs(aggs, values))
            .where(~F.col(_CARRY)).drop(_CARRY))


def _folded_state(aggs: Sequence[Agg]) -> list[Column]:
    """Per-key fold of partials over all buckets: the state after the input."""
    cols = []
    for i, agg in enumerate(aggs):
        src = F.col(f"__in{i}")
        if agg.kind in ("count", "sum"):
            cols.append(F.sum(src).alias(f"__in{i}"))
        elif agg.kind == "min":
            cols.append(F.min(src).alias(f"__in{i}"))
        elif agg.kind == "max":
            cols.append(F.max(src).alias(f"__in{i}"))
        elif agg.kind == "first":
            cols.append(F.min_by(src, F.col(_BUCKET)).alias(f"__in{i}"))
        else:
            cols.append(F.min_by(F.col(f"__p{i}"), F.col(f"__k{i}")).alias(f"__p{i}"))
            cols.append(F.min(F.col(f"__k{i}")).alias(f"__k{i}"))
    return cols


def running_with_state(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       aggs: Sequence[Agg], initial: DataFrame | None = None,
                       bucket_rows: int = DEFAULT_BUCKET_ROWS, min_buckets: int = 1,
                       stats: OrderStats | None = None) -> tuple[DataFrame, DataFrame]:
    """``running`` seeded per key by ``initial``, and the per-key state after ``df``.

    ``initial`` is a state returned by an earlier call (one row per key), so a
    stream can run each micro-batch as a table: the rows get the aggregates of
    everything before them, earlier batches included. The returned state holds
    every key of ``initial`` and of ``df``.
    """
    keys, order = list(keys), list(order)
    base_cols = df.columns
    buckets = plan_buckets(df, order[0], bucket_rows, min_buckets, stats)
    data = (df.select("*", *_data_inputs(aggs, order))
            .withColumn(_BUCKET, buckets.of(F.col(order[0]))).withColumn(_CARRY, F.lit(False)))
    parts = data.groupBy(*keys, _BUCKET).agg(*_partials(aggs, order))
    if initial is not None:
        seed = initial.select(*keys, F.lit(-1).cast("bigint").alias(_BUCKET),
                              *[c for c in parts.columns if c not in keys and c != _BUCKET])
        parts = parts.unionByName(seed)
    earlier = (Window.partitionBy(*keys).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (parts.select(*keys, _BUCKET, F.count(F.lit(1)).over(earlier).alias("__prev"),
                          *_carries(aggs, earlier))
             .where((F.col("__prev") > 0) & (F.col(_BUCKET) >= 0)).drop("__prev")
             .withColumn(_CARRY, F.lit(True)))
    rows = _dealt(data.unionByName(carry, allowMissingColumns=True), buckets, *keys, _BUCKET)
    w = (Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_CARRY).desc(), *order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    values = {a.name: _window_value(a, i, w) for i, a in enumerate(aggs)}
    out = (rows.select(*base_cols, _CARRY, *_outputs(aggs, values))
           .where(~F.col(_CARRY)).drop(_CARRY))
    state = parts.groupBy(*keys).agg(*_folded_state(aggs))
    return out, state


def prefix_max_before(df: DataFrame, order: str, value: str, name: str,
                      bucket_rows: int = GLOBAL_BUCKET_ROWS, buckets: Buckets | None = None,
                      min_buckets: int | None = None) -> DataFrame:
    """Add ``name`` = greatest non-null ``value`` over rows with a strictly smaller ``order``.

    A global prefix maximum (one group over the whole input), so it is always
    split into buckets: each bucket's window sees a carry row holding the maximum
    of all earlier buckets. Rows tying on ``order`` do not see each other.
    """
    if buckets is None:
        if min_buckets is None:
            min_buckets = df.sparkSession.sparkContext.defaultParallelism
        buckets = plan_buckets(df, order, bucket_rows, min_buckets)
    base_cols = df.columns
    data = (df.withColumn(_BUCKET, buckets.of(F.col(order))).withColumn("__v", F.col(value))
            .withColumn(_CARRY, F.lit(False)))
    parts = data.groupBy(_BUCKET).agg(F.max("__v").alias("__v"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # A carry row sits just below the first order value its bucket can hold, so
    # the range frame of every row of the bucket includes it.
    carry = (parts.select(_BUCKET, F.max("__v").over(earlier).alias("__v"))
             .where(F.col("__v").isNotNull())
             .withColumn(order, buckets.start(F.col(_BUCKET)) - F.lit(1))
             .withColumn(_CARRY, F.lit(True)))
    rows = _dealt(data.unionByName(carry, allowMissingColumns=True), buckets, _BUCKET)
    w = (Window.partitionBy(_BUCKET).orderBy(F.col(order))
         .rangeBetween(Window.unboundedPreceding, -1))
    return (rows.select(*base_cols, _CARRY, F.max("__v").over(w).alias(name))
            .where(~F.col(_CARRY)).drop(_CARRY))
