"""Seeded click generators: a partitioned table or an endless stream.

Each click takes its user and URL uniformly from the given lists, indexed by a
seeded hash of the row id, so the same id and seed always give the same click on
any partitioning, and retried tasks reproduce their rows exactly.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _pick(values: Sequence[str], row_id: Column, seed: int) -> Column:
    options = F.array(*[F.lit(v) for v in values])
    index = F.pmod(F.xxhash64(row_id, F.lit(seed)), F.lit(len(values))) + 1
    return F.element_at(options, index.cast("int"))


def generate_clicks(spark: SparkSession, rows: int, users: Sequence[str],
                    urls: Sequence[str], seed: int = 42, partitions: int = 8,
                    start_ms: int = 0, step_ms: int = 1000) -> DataFrame:
    """``rows`` clicks ``seq, user, url, ts_ms``, one every ``step_ms`` from ``start_ms``."""
    ids = spark.range(0, rows, 1, partitions)
    return ids.select(F.col("id").alias("seq"), _pick(users, F.col("id"), seed).alias("user"),
                      _pick(urls, F.col("id"), seed + 1).alias("url"),
                      (F.lit(start_ms) + F.col("id") * F.lit(step_ms)).alias("ts_ms"))


def click_stream(spark: SparkSession, users: Sequence[str], urls: Sequence[str],
                 rows_per_second: int = 1, seed: int = 42) -> DataFrame:
    """An endless stream of clicks at ``rows_per_second``, stamped with the current time."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return ticks.select(F.col("value").alias("seq"),
                        _pick(users, F.col("value"), seed).alias("user"),
                        _pick(urls, F.col("value"), seed + 1).alias("url"),
                        F.unix_millis(F.col("timestamp")).alias("ts_ms"))
