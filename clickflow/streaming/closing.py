"""Streams whose input ends: no row lost to the order of files, no window left open.

Spark moves a watermark between micro-batches, so rows of a file read late can fall
behind it, and the last windows wait for rows that never come. Two devices mend this.

``run_to_end`` gives a query a second source that stays empty until everything landed has
been read. Then one row far in the future arrives on it, passes every window and timer,
and what was open is emitted.

``split_late`` decides row by row, in arrival order, which windows had closed already, as a
stream does that handles one row at a time. It carries the greatest time seen from batch to
batch as a single row. What was in time goes to one output and what was late to another, so
a windowed query on the first needs no allowance for disorder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators import watermark as wm
from clickflow.streaming import io

# 2200-01-01 UTC: later than any event, and still a valid timestamp in pandas.
END_MS = 7_258_118_400_000


def run_to_end(spark: SparkSession, path: str, schema: str, last_row: tuple,
               start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Run a query over everything available, and once more to close what is open.

    ``start(end)`` starts the query, from its checkpoint if it has one; ``end`` is a stream
    to unite with the input before its watermark is set. It brings ``last_row``, whose event
    time is ``END_MS``, after all else. Rows that land later come too late for any window and
    make the query fail, so call this when the input is complete."""
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/end")

    def run() -> None:
        io.finish(start(spark.readStream.schema(schema).parquet(f"{path}/end")))

    run()
    spark.createDataFrame([last_row], schema).write.mode("append").parquet(f"{path}/end")
    run()


def split_late(events: DataFrame, order: str, ts_ms: str, size_ms: int, slide_ms: int, path: str,
               on_time: Callable[[DataFrame], DataFrame], late: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Deal the (row, window) pairs of a stream out to two tables, ``on_time`` and ``late``.

    A pair is late if an earlier row, by ``order``, has a time at or past the window's end.
    Within a batch, rows may come in any order; a later batch holds later rows. The two
    functions shape what is written to ``path/on_time`` and ``path/late``; they get the
    events' columns with ``window_start``, ``window_end`` and ``watermark_ms`` (the greatest
    earlier time). A batch that is tried again replaces its own output."""
    spark = events.sparkSession
    seen = "batch long, greatest_ms long"
    spark.createDataFrame([(-1, None)], seen).write.mode("ignore").parquet(f"{path}/seen/first")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = (spark.read.schema(seen).option("recursiveFileLookup", "true").parquet(f"{path}/seen")
                   .where(F.col("batch") < batch_id).agg(F.max("greatest_ms")).first()[0])
        batch.persist()
        try:
            pairs = wm.windows_with_lateness(batch, order, ts_ms, size_ms, slide_ms).drop("dropped").withColumn(
                "watermark_ms", F.greatest("watermark_ms", F.lit(earlier).cast("long")))
            is_late = F.coalesce(F.col("window_end") <= F.col("watermark_ms"), F.lit(False))
            on_time(pairs.where(~is_late)).write.mode("overwrite").parquet(f"{path}/on_time/{batch_id}")
            late(pairs.where(is_late)).write.mode("overwrite").parquet(f"{path}/late/{batch_id}")
            (batch.agg(F.max(ts_ms).alias("greatest_ms")).select(F.lit(batch_id).cast("long").alias("batch"), "greatest_ms")
             .write.mode("overwrite").parquet(f"{path}/seen/{batch_id}"))
        finally:
            batch.unpersist()

    return (events.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{path}/_checkpoint")
            .trigger(availableNow=True).start())


def read_split(spark: SparkSession, path: str, label: str) -> DataFrame:
    """Everything that ``on_time`` or ``late`` holds, over all batches."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/{label}")


def window_counts_on_time(events: DataFrame, order: str, ts_ms: str, item: str, size_ms: int, slide_ms: int,
                          path: str) -> Callable[[DataFrame], DataFrame]:
    """Run ``split_late`` on a stream of events, then count what was in time.

    Returns a function that takes the ``end`` stream of ``run_to_end`` (COUNT_SCHEMA) and gives
    the counts as a stream, each window's once: ``window_start, window_end``, the item,
    ``view_count`` and ``end_time``, which carries the watermark. Late pairs stay in ``path/late``."""
    kind = events.schema[item].dataType.simpleString()
    io.finish(split_late(events, order, ts_ms, size_ms, slide_ms, path, on_time=lambda pairs: pairs.groupBy(
        "window_end", item).agg(F.count(F.lit(1)).alias("n")), late=lambda pairs: pairs))

    def counts(end: DataFrame) -> DataFrame:
        partial = (events.sparkSession.readStream.option("recursiveFileLookup", "true")
                   .schema(f"window_end long, `{item}` {kind}, n long").parquet(f"{path}/on_time"))
        # A window that a row is in time for ends after all earlier times, and none ends later
        # than its size after the greatest of them: with this delay, nothing is dropped.
        timed = (partial.unionByName(end, allowMissingColumns=True)
                 .withColumn("end_time", F.timestamp_millis("window_end")).withWatermark("end_time", f"{size_ms} milliseconds"))
        return timed.groupBy("end_time", item).agg(F.sum("n").alias("view_count")).select(
            (F.unix_millis("end_time") - size_ms).alias("window_start"), F.unix_millis("end_time").alias("window_end"),
            item, "view_count", "end_time")

    return counts


COUNT_SCHEMA, LAST_COUNT = "window_end long, n long", (END_MS, 0)
EVENT_SCHEMA, LAST_EVENT = "ts_ms long", (END_MS,)
