"""Zero-disorder watermarks replayed over a table in arrival order.

A streaming job with a bounded-disorder watermark of ``delay`` ms holds, when
row q arrives, the watermark ``M(q) - delay - 1``, where ``M(q)`` is the greatest
event time among rows that arrived before q. A window whose end is at or below
``M(q) - delay`` has already fired, so q no longer counts in it. On a table the
same decision is a global prefix maximum over the arrival order, which
``scan.prefix_max_before`` computes in buckets so that it never runs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators import scan
from clickflow.operators.windows import assign_windows


def with_max_seen(df: DataFrame, order: str, ts_ms: str, name: str = "max_seen_ms",
                  bucket_rows: int = scan.GLOBAL_BUCKET_ROWS,
                  min_buckets: int | None = None) -> DataFrame:
    """Add the greatest ``ts_ms`` among rows with a smaller ``order`` (null for none)."""
    return scan.prefix_max_before(df, order, ts_ms, name, bucket_rows=bucket_rows,
                                  min_buckets=min_buckets)


def with_event_time(df: DataFrame, order: str, ts_ms: str, delay_ms: int = 0,
                    bucket_rows: int = scan.GLOBAL_BUCKET_ROWS) -> DataFrame:
    """Rows with an event time, each with the watermark in force when it arrived.

    Adds ``event_time`` (timestamp), ``watermark_ms`` (``M - delay - 1``, null
    before any time was seen) and ``is_late`` (event time at or below the
    watermark). Rows without an event time are set aside by the caller's filter
    and never returned.
    """
    timed = df.where(F.col(ts_ms).isNotNull())
    seen = with_max_seen(timed, order, ts_ms, "__m", bucket_rows)
    watermark = F.col("__m") - F.lit(delay_ms + 1)
    return (seen.withColumn("event_time", F.timestamp_millis(F.col(ts_ms)))
            .withColumn("watermark_ms", watermark)
            .withColumn("is_late", F.coalesce(F.col(ts_ms) <= watermark, F.lit(False)))
            .drop("__m"))


def windows_with_lateness(df: DataFrame, order: str, ts_ms: str, size_ms: int, slide_ms: int,
                          delay_ms: int = 0,
                          bucket_rows: int = scan.GLOBAL_BUCKET_ROWS) -> DataFrame:
    """Every (row, window) pair with ``watermark_ms`` and ``dropped``.

    ``watermark_ms`` is ``M(q)``, the greatest earlier event time; a pair is
    ``dropped`` when the window had closed on arrival, ``window_end <= M(q) - delay``.
    """
    timed = df.where(F.col(ts_ms).isNotNull())
    seen = with_max_seen(timed, order, ts_ms, "watermark_ms", bucket_rows)
    pairs = assign_windows(seen, ts_ms, size_ms, slide_ms)
    closed = F.col("window_end") <= F.col("watermark_ms") - F.lit(delay_ms)
    return pairs.withColumn("dropped", F.coalesce(closed, F.lit(False)))
