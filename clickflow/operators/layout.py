"""Data layout: custom routing, co-location by key, even spreading, per-partition hooks."""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.session import ship_package


def partition_custom(df: DataFrame, partition: Column, num_partitions: int,
                     name: str = "partition") -> DataFrame:
    """Place every row in the partition ``partition`` computes (0 .. n-1, null as 0).

    ``repartitionById`` takes the value as the partition index itself; hashing
    it with ``repartition(n, expr)`` would scatter the values instead. The
    physical index is returned in ``name``.
    """
    target = F.coalesce(partition.cast("int"), F.lit(0))
    placed = df.withColumn("__target", target).repartitionById(num_partitions, F.col("__target"))
    return placed.withColumn(name, F.spark_partition_id()).drop("__target")


def remainder_route(value: Column, modulus: int, num_partitions: int) -> Column:
    """Partition of ``value % modulus`` (truncated, sign of the value) over a
    ``num_partitions`` layout: negative remainders wrap around from the top."""
    return F.pmod(value % F.lit(modulus), F.lit(num_partitions))


def key_by(df: DataFrame, key: str | Column, num_partitions: int | None = None,
           name: str = "partition") -> DataFrame:
    """Bring rows with equal ``key`` (nulls together) into one partition."""
    key = F.col(key) if isinstance(key, str) else key
    placed = df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    return placed.withColumn(name, F.spark_partition_id())


def rebalance(df: DataFrame, num_partitions: int, name: str = "partition") -> DataFrame:
    """Spread rows evenly over ``num_partitions`` (round robin; 1 gathers them all).

    Spark sorts rows locally before a round-robin exchange, so a retried task
    sends every row where it went the first time.
    """
    return df.repartition(num_partitions).withColumn(name, F.spark_partition_id())


class _ListParam(AccumulatorParam):
    def zero(self, value):
        return []

    def addInPlace(self, a, b):
        a.extend(b)
        return a


def lifecycle_log(spark) -> "object":
    """An accumulator collecting ``(event, partition)`` pairs from ``map_with_lifecycle``."""
    return spark.sparkContext.accumulator([], _ListParam())


def map_with_lifecycle(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                       setup: Callable[[int], None] | None = None,
                       teardown: Callable[[int], None] | None = None,
                       log=None) -> DataFrame:
    """Map Arrow batches with ``fn``, running ``setup`` before and ``teardown`` after
    the rows of every partition that runs, each given the partition's index.

    ``log``, an accumulator from ``lifecycle_log``, records each hook call.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TaskContext.get().partitionId()
        if setup:
            setup(index)
        if log is not None:
            log.add([("open", index)])
        try:
            for batch in batches:
                yield fn(batch)
        finally:
            if teardown:
                teardown(index)
            if log is not None:
                log.add([("close", index)])
    return df.mapInPandas(run, schema)
