"""Keeping the user table current from its change feed, and polling it.

``UpsertTable`` stores the table as hash buckets of ``user_id`` with versioned
folders (``streaming.versioned``): micro-batch ``v`` rewrites only the buckets its
changes touch. A retried batch rewrites exactly its own folders, and a restarted
query builds on the last recorded state, so merging is idempotent and resumes
after the last applied change. Each row remembers the
``change_id`` that set it; a change applies only when newer, so replayed
changes have no effect.

``poll_snapshots`` re-reads a table every interval and stores each complete
snapshot under its poll number: rows deleted at the source disappear from the
next snapshot.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.enrich import latest_per_key
from clickflow.streaming.versioned import VersionedBuckets

VALUES = ["user_sex", "user_age"]
COLUMNS = ["user_id", "user_name", "user_sex", "user_age", "last_change_id"]


class UpsertTable:
    """A bucketed, versioned user table merged by ``user_id``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark = spark
        self.store = VersionedBuckets(spark, path, ["user_id"], buckets)

    def exists(self) -> bool:
        return self.store.exists()

    def initialize(self, users: DataFrame) -> None:
        """Store ``users`` (``user_id, user_name, user_sex, user_age``) as version 0."""
        rows = users.select("user_id", "user_name", *VALUES,
                            F.lit(None).cast("bigint").alias("last_change_id"))
        self.store.write(rows, 0, self.store.touched(rows), {})

    def merge(self, changes: DataFrame, version: int) -> None:
        """Apply one batch of changes as version ``version`` (> 0)."""
        state = self.store.state(version)
        latest = latest_per_key(changes.where(F.col("user_id").isNotNull()), "user_id",
                                ["change_id"], VALUES).persist()
        try:
            touched = self.store.touched(latest)
            current = self.store.read(state, touched)
            if current is None:
                current = self.spark.createDataFrame([], ", ".join(
                    ["user_id string", "user_name string", "user_sex string",
                     "user_age int", "last_change_id bigint"]))
            incoming = latest.select("user_id", *[F.col(v).alias(f"__n_{v}") for v in VALUES],
                                     F.col("change_id").alias("__n_id"))
            joined = current.select(*COLUMNS).join(incoming, "user_id", "full_outer")
            newer = F.col("__n_id").isNotNull() & (
                F.col("last_change_id").isNull() | (F.col("__n_id") > F.col("last_change_id")))
            merged = joined.select(
                "user_id", "user_name",
                *[F.when(newer, F.col(f"__n_{v}")).otherwise(F.col(v)).alias(v) for v in VALUES],
                F.when(newer, F.col("__n_id")).otherwise(F.col("last_change_id"))
                .alias("last_change_id"))
            self.store.write(merged, version, touched, state)
        finally:
            latest.unpersist()

    def read(self) -> DataFrame:
        """The table as last recorded."""
        return self.store.read(self.store.state(2**62)).select(*COLUMNS)


def upsert_stream(changes: DataFrame, table: UpsertTable, checkpoint: str,
                  trigger: dict | None = None):
    """Merge every micro-batch of ``changes`` into ``table``; batch ``i`` is version ``i + 1``."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id + 1)

    return (changes.writeStream.foreachBatch(merge_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def poll_snapshots(spark: SparkSession, read_snapshot: Callable[[SparkSession], DataFrame],
                   path: str, checkpoint: str, interval: str = "5 seconds",
                   polls: int | None = None, timeout_s: int = 600):
    """Re-read a table every ``interval``, writing each complete snapshot to
    ``path/poll=<n>``. With ``polls``, stop after that many snapshots; fewer within
    ``timeout_s``, or a failed read, raise an error."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def take_snapshot(batch: DataFrame, batch_id: int) -> None:
        read_snapshot(spark).write.mode("overwrite").parquet(f"{path}/poll={batch_id}")

    query = (ticks.writeStream.foreachBatch(take_snapshot)
             .option("checkpointLocation", checkpoint)
             .trigger(processingTime=interval).start())
    if polls is None:
        return query
    deadline = time.time() + timeout_s
    done = 0
    while done < polls and query.isActive and time.time() < deadline:
        time.sleep(0.2)
        done = len([p for p in query.recentProgress if p.get("batchId") is not None])
    error = query.exception()
    query.stop()
    if error is not None:
        raise RuntimeError(f"polling failed: {error}")
    if done < polls:
        raise TimeoutError(f"{done} of {polls} snapshots after {timeout_s} s")
    return query


def enrich_with_fresh_table(facts: DataFrame, read_table: Callable[[SparkSession], DataFrame],
                            enrich: Callable[[DataFrame, DataFrame], DataFrame], path: str,
                            checkpoint: str, interval: str | None = "5 seconds"):
    """Enrich each micro-batch of ``facts`` from a table re-read for that batch.

    ``read_table(spark)`` returns the table as it is now (for example over JDBC);
    with a processing-time trigger of ``interval`` it is re-read at most that
    often, so the lookup never lags the table by more than one interval.
    ``enrich(batch, table)`` returns the enriched rows, written to
    ``path/batch=<id>`` in overwrite mode so that a retried batch rewrites only
    its own output. With ``interval`` None the stream runs once over what is
    available.
    """
    spark = facts.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        enrich(batch, read_table(spark)).write.mode("overwrite").parquet(
            f"{path}/batch={batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (facts.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
