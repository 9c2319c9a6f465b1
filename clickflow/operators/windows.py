"""Event-time windows over epoch milliseconds: assignment, counts and top-N.

Windows start at multiples of ``slide`` since the epoch and are half-open,
``[start, start + size)``. Assignment is integer arithmetic and an ``explode`` of
a literal-length array, so it stays in the JVM and exact for any epoch value; the
per-window count then gets map-side partial aggregation, which absorbs hot URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_starts(ts_ms: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every window holding ``ts_ms`` (null time: no window)."""
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("window size and slide must be positive")
    ts = _col(ts_ms).cast("bigint")
    last = ts - F.pmod(ts, F.lit(slide_ms))
    n = -(-size_ms // slide_ms)
    starts = F.array(*[last - F.lit(i * slide_ms) for i in range(n)])
    if size_ms % slide_ms:
        starts = F.filter(starts, lambda s: s + F.lit(size_ms) > ts)
    return F.when(ts.isNotNull(), starts)


def assign_windows(df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int,
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (row, window holding it); rows without a time get none."""
    timed = df.where(F.col(ts_ms).isNotNull())
    return (timed.withColumn(start, F.explode(window_starts(ts_ms, size_ms, slide_ms)))
            .withColumn(end, F.col(start) + F.lit(size_ms)))


def short_window_pairs(df: DataFrame, ts_ms: str, item: str, size_ms: int, slide_ms: int) -> DataFrame:
    """``assign_windows`` for windows so short that most items are seen in them once, and
    counting them before they are brought together saves nothing: a task would hold all pairs
    of its part of a file. The pairs of more than ROWS_PER_TASK rows come dealt out by window
    and item, to tasks of at most about as many rows of ``df``."""
    pairs = assign_windows(df, ts_ms, size_ms, slide_ms)
    tasks = -(-df.count() // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(max(tasks, usual), "window_start", item) if tasks > 1 else pairs


def window_counts(df: DataFrame, ts_ms: str, item: str, size_ms: int, slide_ms: int,
                  count: str = "view_count") -> DataFrame:
    """Rows per (window, item): ``window_start, window_end, item, count``."""
    return (assign_windows(df.select(ts_ms, item), ts_ms, size_ms, slide_ms)
            .groupBy("window_start", "window_end", item)
            .agg(F.count(F.lit(1)).alias(count)))


def top_n(counts: DataFrame, group: str | list[str], item: str, count: str, n: int,
          rank: str = "rank") -> DataFrame:
    """The ``n`` items with the highest count per group, ranked from 1.

    Ties go to the item that sorts first by code point; a null item sorts last.
    A group with fewer than ``n`` items returns the rows it has. Spark applies the
    limit on both sides of the shuffle (``WindowGroupLimit``), so only ``n`` rows
    per group and map task cross the network.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.col(count).desc(), F.col(item).asc_nulls_last())
    return (counts.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= n))


def window_top_n(df: DataFrame, ts_ms: str, item: str, size_ms: int, slide_ms: int, n: int,
                 count: str = "view_count") -> DataFrame:
    """Top ``n`` items per sliding window: ``window_start, window_end, rank, item, count``."""
    ranked = top_n(window_counts(df, ts_ms, item, size_ms, slide_ms, count),
                   "window_start", item, count, n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                         item, count)
