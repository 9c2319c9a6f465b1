"""Caller logic per key with state and event-time timers, and windowed aggregates.

``keyed_process`` runs a ``StatefulProcessor`` of the caller's per key, in event
time; ``BufferedTopN`` is the classic example: it keeps the n best windowed
counts arriving for one window end, and when the watermark passes that end it
emits them as a printed report and clears its state.

``window_aggregate`` runs a caller's incremental aggregate per key and window
(any Spark aggregate columns, merged partially on each side of the shuffle), then
a finisher that sees the key, the window bounds and the aggregates. It works on
tables and on streams alike.
"""

from __future__ import annotations

import heapq
from itertools import chain
from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from clickflow.operators import windows as win
from clickflow.plans.page_windows import REPORT_END_LABEL, REPORT_RULE, REPORT_VIEWS_LABEL
from clickflow.session import ship_by_value, ship_package, use_rocksdb

REPORT = T.StructType([T.StructField("window_end", T.LongType()),
                       T.StructField("report", T.StringType())])
_COUNT = T.StructType([T.StructField("url", T.StringType()),
                       T.StructField("view_count", T.LongType())])


def _ms_text(ms: int) -> str:
    stamp = pd.Timestamp(ms, unit="ms", tz="UTC")
    frac = f"{ms % 1000:03d}".rstrip("0") or "0"
    return stamp.strftime("%Y-%m-%d %H:%M:%S.") + frac


def _report_order(row: tuple) -> tuple:
    url, count = row
    return -count, url is None, (url or "").encode("utf-8")


class BufferedTopN(StatefulProcessor):
    """Per window end: keep the n best (url, count) rows, by count descending and URL
    ascending (null last), and on the timer at the window end report and clear them.
    A URL's count arrives once per window, so rows beyond the best n never matter."""

    def __init__(self, n: int = 2):
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", _COUNT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        best = self._kept()
        for pdf in rows:
            counts = ((None if pd.isna(url) else url, int(n))
                      for url, n in pdf[["url", "view_count"]].itertuples(index=False, name=None))
            best = heapq.nsmallest(self.n, chain(best, counts), key=_report_order)
        if best:
            self.buffer.put(best)
            self.handle.registerTimer(int(key[0]))
        return iter([])

    def _kept(self) -> list[tuple]:
        return [tuple(r) for r in self.buffer.get()] if self.buffer.exists() else []

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        counts = sorted(self._kept(), key=_report_order)
        self.buffer.clear()
        lines = [f"{REPORT_RULE}\n", f"{REPORT_END_LABEL}{_ms_text(int(key[0]))}\n"]
        for i, (url, n) in enumerate(counts):
            lines.append(f"No.{i + 1} url:{'null' if url is None else url}{REPORT_VIEWS_LABEL}{n}\n")
        lines.append(f"{REPORT_RULE}\n")
        if counts:
            yield pd.DataFrame({"window_end": [int(key[0])], "report": ["".join(lines)]})

    def close(self) -> None:
        pass


def keyed_process(df: DataFrame, key: str, processor: StatefulProcessor,
                  output: T.StructType, time_col: str | None = None,
                  delay: str = "0 seconds") -> DataFrame:
    """Run ``processor`` per ``key`` in event time.

    With ``time_col`` (a timestamp) the watermark is set on it with ``delay`` of
    allowed disorder; without, ``df`` must already carry a watermark, such as
    the one a windowed aggregation passes on.
    """
    spark = df.sparkSession
    ship_package(spark)
    ship_by_value(type(processor).__module__)
    use_rocksdb(spark, required=True)
    if time_col:
        df = df.withWatermark(time_col, delay)
    return df.groupBy(key).transformWithStateInPandas(processor, output, "Append", "EventTime")


def top_n_reports(counts: DataFrame, n: int = 2) -> DataFrame:
    """Reports of the top ``n`` URLs per window from the stream of closed windowed
    counts of ``streaming.windows.windowed_counts``, each printed when its
    window's end passes the watermark."""
    return keyed_process(counts, "window_end", BufferedTopN(n), REPORT)


def window_aggregate(df: DataFrame, key: str, ts_ms: str, size_ms: int, slide_ms: int,
                     aggregates: Sequence[Column],
                     finish: Callable[[Column, Column, Column, list[Column]], list[Column]]
                     ) -> DataFrame:
    """Aggregate per key and sliding window, then shape each result with ``finish``.

    ``aggregates`` are Spark aggregate columns (partial aggregation applies on
    each side of the shuffle); ``finish(key, window_start, window_end, values)``
    returns the output columns. On a stream (with a watermark on the event time
    ``event_time``, e.g. from ``streaming.windows.with_event_time``) each window
    is emitted once, when it closes.
    """
    names = [f"__a{i}" for i in range(len(aggregates))]
    values = [a.alias(n) for a, n in zip(aggregates, names)]
    if df.isStreaming:
        w = F.window(F.col("event_time"), f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
        grouped = (df.groupBy(key, w.alias("__w")).agg(*values)
                   .withColumn("window_start", F.unix_millis(F.col("__w.start")))
                   .withColumn("window_end", F.unix_millis(F.col("__w.end"))))
    else:
        pairs = win.short_window_pairs(df, ts_ms, key, size_ms, slide_ms)
        grouped = pairs.groupBy(key, "window_start", "window_end").agg(*values)
    return grouped.select(*finish(F.col(key), F.col("window_start"), F.col("window_end"),
                                  [F.col(n) for n in names]))
