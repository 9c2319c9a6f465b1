"""Running fold of a key's values with a caller's binary function, per record.

``running_reduce`` emits, for every row, ``fn`` folded over the non-null values of
its key's rows so far in arrival order, seeded by the first value. Built-in
aggregates (``scan.running``) cover sums, extremes and counts; this is for
functions Spark has no aggregate for.

``fn`` must be associative, which lets the fold run in pieces that are never a
whole key: rows are cut into ranges of the order column, each (key, range) is
folded on its own, the partial results are folded per key over the ranges (one
row per range), and each (key, range) is then replayed row by row, seeded with
the fold of everything before it. Every pandas group therefore holds at most one
range of one key.
"""

from __future__ import annotations

from typing import Any, Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators import scan
from clickflow.session import ship_package


def _fold(values, fn, seed=None):
    acc, seen = seed, seed is not None
    for v in values:
        if v is None or (isinstance(v, float) and pd.isna(v)):
            continue
        acc, seen = (fn(acc, v) if seen else v), True
    return acc


def running_reduce(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   fn: Callable[[Any, Any], Any], name: str,
                   bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``name``: ``fn`` folded over the key's non-null ``value`` so far (null before any)."""
    ship_package(df.sparkSession)
    keys, order = list(keys), list(order)
    vtype = df.schema[value].dataType
    buckets = scan.plan_buckets(df, order[0], bucket_rows)
    rows = df.withColumn("__b", buckets.of(F.col(order[0])))
    key_fields = [rows.schema[k] for k in keys]
    part_schema = T.StructType(key_fields + [T.StructField("__b", T.LongType()),
                                             T.StructField("__v", vtype)])

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        out = pdf.iloc[:1][keys + ["__b"]].copy()
        out["__v"] = [_fold(pdf[value].tolist(), fn)]
        return out

    def carries(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__b", kind="stable")
        seeds, acc, seen = [], None, False
        for v in pdf["__v"].tolist():
            seeds.append(acc if seen else None)
            if v is not None and not (isinstance(v, float) and pd.isna(v)):
                acc, seen = (fn(acc, v) if seen else v), True
        out = pdf[keys + ["__b"]].copy()
        out["__v"] = seeds
        return out

    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(name, vtype)])
    names = [f.name for f in out_schema.fields]

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        carry = pdf[pdf["__carry"]]
        data = pdf[~pdf["__carry"]].sort_values(order, kind="stable")
        acc = carry["__v"].iloc[0] if len(carry) else None
        seen = acc is not None and not (isinstance(acc, float) and pd.isna(acc))
        running = []
        for v in data[value].tolist():
            if v is not None and not (isinstance(v, float) and pd.isna(v)):
                acc, seen = (fn(acc, v) if seen else v), True
            running.append(acc if seen else None)
        data = data.copy()
        data[name] = running
        return data[names]

    if buckets.count <= 1:
        seeded = rows.withColumn("__carry", F.lit(False)).withColumn("__v", F.lit(None).cast(vtype))
    else:
        parts = rows.groupBy(*keys, "__b").applyInPandas(partial, part_schema)
        seeds = parts.groupBy(*keys).applyInPandas(carries, part_schema)
        seeded = (rows.withColumn("__carry", F.lit(False)).withColumn("__v", F.lit(None).cast(vtype))
                  .unionByName(seeds.where(F.col("__v").isNotNull())
                               .withColumn("__carry", F.lit(True)), allowMissingColumns=True))
    return seeded.groupBy(*keys, "__b").applyInPandas(replay, out_schema)


def fold_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  fn: Callable[[tuple, tuple], tuple]) -> DataFrame:
    """For every row, its key's rows so far folded one by one with any function.

    ``fn(folded, next)`` takes and returns a tuple of ``values``; it need be neither
    associative nor commutative. A key's first row is its first folded value, without a
    call. The folded values take the place of ``values``. Null keys are one key.

    Such a fold has no parts that could be worked out apart, so a key's rows pass through
    one task, in order and as a stream: the task keeps the folded value and one batch,
    however many rows the key has. ``running_reduce`` splits busy keys, for associative functions."""
    keys, order, values = list(keys), list(order), list(values)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, folded = None, None
        for batch in batches:
            names = batch.schema.names
            of = lambda columns: zip(*(batch.column(names.index(c)).to_pylist() for c in columns))
            found = []
            for key, item in zip(of(keys), of(values)):
                folded = fn(folded, item) if key == current else item
                current = key
                found.append(folded)
            columns = {n: batch.column(i) for i, n in enumerate(names)}
            for i, name in enumerate(values):
                columns[name] = pa.array([f[i] for f in found], batch.schema.field(name).type)
            yield pa.RecordBatch.from_pydict(columns)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(fold, df.schema)
