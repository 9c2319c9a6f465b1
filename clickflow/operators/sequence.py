"""Neighbouring rows of a key, and sessions: what comes before, and after how long a pause.

Both avoid a window over all rows of a key. ``with_previous`` cuts the order into ranges
and gives each range the last row before it; ``sessions`` first folds all events of one
pause length into one row, since no pause can part them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickflow.operators import scan


def _before(fields: Sequence[str], rows: WindowSpec) -> Column:
    """The row before as a struct of ``fields``. They are looked up one by one: a struct would
    be shuffled and sorted with the columns that it repeats."""
    return F.when(F.lag(F.lit(True)).over(rows), F.struct(*[F.lag(f).over(rows).alias(f) for f in fields]))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str], name: str,
                  bucket_rows: int = scan.DEFAULT_BUCKET_ROWS, ranges: scan.Buckets | None = None) -> DataFrame:
    """Add ``name``: a struct of ``fields`` of the key's row just before, null for the first.

    The first column of ``order`` is a whole number and never null. Null keys are one key.
    Planning the ``ranges`` runs ``df`` once; where that is costly, pass those of a table with
    about the same order."""
    ranges = ranges or scan.plan_buckets(df, order[0], bucket_rows)
    if ranges.count <= 1:
        return df.withColumn(name, _before(fields, Window.partitionBy(*keys).orderBy(*order)))
    rows = df.withColumns({"__range": ranges.of(F.col(order[0])), "__carry": F.lit(False)})
    last = rows.groupBy(*keys, "__range").agg(F.max_by(F.struct(*fields), F.struct(*order)).alias("__value"))
    # One row per key and range: the last row of the range before that has any.
    carried = (last.withColumn("__value", F.lag("__value").over(Window.partitionBy(*keys).orderBy("__range")))
               .where(F.col("__value").isNotNull())
               .select(*keys, "__range", *[F.col("__value")[f].alias(f) for f in fields if f not in keys],
                       F.lit(True).alias("__carry")))
    within = Window.partitionBy(*keys, "__range").orderBy(F.col("__carry").desc(), *order)
    return (rows.unionByName(carried, allowMissingColumns=True).withColumn(name, _before(fields, within))
            .where(~F.col("__carry")).select(*df.columns, name))


def sessions(events: DataFrame, key: str, time_ms: str, pause_ms: int) -> DataFrame:
    """Longest runs of a key's events with at most ``pause_ms`` between neighbours.

    One row per session: the key, ``session_start``, ``session_end`` and ``events``. Rows
    without a time are ignored; null keys are one key. Events in the same stretch of
    ``pause_ms`` always belong together, so a key has one row per stretch when its
    sessions are put in order, however busy it is."""
    stretch = F.floor(F.col(time_ms) / F.lit(pause_ms))
    folded = events.where(F.col(time_ms).isNotNull()).groupBy(key, stretch.alias("__stretch")).agg(
        F.min(time_ms).alias("__from"), F.max(time_ms).alias("__to"), F.count(F.lit(1)).alias("__n"))
    by_time = Window.partitionBy(key).orderBy("__from")
    starts = F.coalesce(F.col("__from") - F.lag("__to").over(by_time) > pause_ms, F.lit(True))
    return (folded.withColumn("__starts", starts.cast("long"))
            .withColumn("__session", F.sum("__starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(key, "__session").agg(F.min("__from").alias("session_start"), F.max("__to").alias("session_end"),
                                           F.sum("__n").alias("events")).drop("__session"))
