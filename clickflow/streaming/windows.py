"""Event-time windows on streams: watermarked counts, then a top-N per closed window.

Spark advances the watermark between micro-batches (``max event time - delay``)
and, in append mode, emits a window's count once, after the watermark passes its
end; rows for windows already emitted are dropped. The ranking runs per
micro-batch of the count stream: append mode delivers all URLs of a window in
the same batch, so ranking there with the table operator is exact and never
holds a window's URL list in state.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators import windows as win
from clickflow.plans.page_windows import render_top_report
from clickflow.session import use_rocksdb


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def with_event_time(events: DataFrame, ts_ms: str, delay_ms: int = 0) -> DataFrame:
    """Add ``event_time`` from epoch milliseconds and a watermark allowing ``delay_ms``
    of disorder. Rows without a time are set aside; they belong to no window."""
    timed = events.where(F.col(ts_ms).isNotNull()).withColumn(
        "event_time", F.timestamp_millis(F.col(ts_ms)))
    return timed.withWatermark("event_time", _interval(delay_ms))


def windowed_counts(events: DataFrame, ts_ms: str, item: str, size_ms: int, slide_ms: int,
                    delay_ms: int = 0) -> DataFrame:
    """Count per (window, item), emitted once per window when it closes (append mode)."""
    use_rocksdb(events.sparkSession)
    timed = with_event_time(events, ts_ms, delay_ms)
    w = F.window("event_time", _interval(size_ms), _interval(slide_ms))
    counts = timed.groupBy(w.alias("w"), item).agg(F.count(F.lit(1)).alias("view_count"))
    # ``end_time`` keeps the watermark of the event time, so a stateful operator
    # downstream can keep using it.
    return counts.select(F.unix_millis(F.col("w.start")).alias("window_start"),
                         F.unix_millis(F.col("w.end")).alias("window_end"), item, "view_count",
                         F.col("w.end").alias("end_time"))


def rank_batches(counts: DataFrame, item: str, n: int, path: str, checkpoint: str,
                 trigger: dict | None = None,
                 extra: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Rank each closed window's items and write ``top`` and ``report`` per batch.

    Output goes to ``path/top/batch=<id>`` and ``path/report/batch=<id>`` in
    overwrite mode, so a retried batch rewrites only its own output.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        top = (win.top_n(batch, "window_start", item, "view_count", n)
               .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                       item, "view_count"))
        top.persist()
        try:
            top.write.mode("overwrite").parquet(f"{path}/top/batch={batch_id}")
            render_top_report(top).write.mode("overwrite").parquet(
                f"{path}/report/batch={batch_id}")
            if extra:
                extra(top, batch_id)
        finally:
            top.unpersist()

    return (counts.writeStream.outputMode("append").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
