"""Per-record running aggregates on a stream, with keyed state across micro-batches.

The stream form of ``operators.scan.running``: the same ``Agg`` specs, one output
row per input row, the key's accumulator kept in Spark's state store so that it
survives micro-batches, restarts and lost executors (the checkpoint holds it).
Within a micro-batch a key's rows are taken in ``order``; between micro-batches,
in arrival order. Each key's rows of one micro-batch are handled as one pandas
frame with vectorised cumulative operations; state never expires.

``running_in_batches`` is the alternative for large micro-batches: it runs each
batch through the table operator, seeded with the state of the batches before,
so hot keys are split within a batch and no Python runs at all.

Callers who want only the latest value per key, not one row per record, should
use a plain ``groupBy().agg()`` in update mode instead: it is cheaper.
"""

from __future__ import annotations

import json
from typing import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickflow.operators import scan
from clickflow.operators.scan import Agg
from clickflow.session import ship_package, use_rocksdb
from clickflow.streaming.versioned import VersionedBuckets


def _output_schema(df: DataFrame, aggs: Sequence[Agg]) -> T.StructType:
    fields = list(df.schema.fields)
    types = {f.name: f.dataType for f in df.schema.fields}
    for agg in aggs:
        if agg.kind in ("count", "sum"):
            fields.append(T.StructField(agg.name, T.LongType()))
        elif agg.kind in ("min", "max", "first"):
            fields.append(T.StructField(agg.name, types[agg.value]))
        else:
            fields.extend(T.StructField(f"{agg.name}_{f}", types[f]) for f in agg.fields)
    return T.StructType(fields)


def _plain(v):
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA:
        return None
    return v.item() if hasattr(v, "item") else v


def _apply(pdf: pd.DataFrame, aggs: Sequence[Agg], acc: dict) -> tuple[pd.DataFrame, dict]:
    """Running values of one key over its rows of one micro-batch, after ``acc``."""
    n = len(pdf)
    out = pdf
    new_acc: dict = {}
    for agg in aggs:
        prev = acc.get(agg.name)
        if agg.kind == "count":
            start = prev or 0
            out[agg.name] = np.arange(start + 1, start + n + 1, dtype="int64")
            new_acc[agg.name] = start + n
        elif agg.kind == "sum":
            v = pdf[agg.value]
            seen = v.notna().cumsum().to_numpy() > 0
            total = v.fillna(0).astype("int64").cumsum().to_numpy() + (prev or 0)
            if prev is not None:
                seen[:] = True
            vals = pd.array([int(x) if s else None for x, s in zip(total, seen)], dtype="Int64")
            out[agg.name] = vals
            new_acc[agg.name] = _plain(vals[-1]) if n else prev
        elif agg.kind in ("min", "max"):
            v = pdf[agg.value].astype("float64")
            run = (v.cummin() if agg.kind == "min" else v.cummax()).ffill()
            if prev is not None:
                pick = np.fmin if agg.kind == "min" else np.fmax
                run = pd.Series(pick(run.to_numpy(), float(prev)), index=run.index)
            vals = pd.array([None if np.isnan(x) else int(x) for x in run], dtype="Int64")
            out[agg.name] = vals
            new_acc[agg.name] = _plain(vals[-1]) if n else prev
        elif agg.kind == "first":
            if prev is None:
                prev = {"v": _plain(pdf[agg.value].iloc[0])} if n else None
            out[agg.name] = [prev["v"] if prev else None] * n
            new_acc[agg.name] = prev
        else:
            v = pdf[agg.value].astype("float64").to_numpy()
            key = -v if agg.kind == "max_by" else v
            best = prev["k"] if prev else np.inf
            rows_best: list = []
            chosen = prev["row"] if prev else None
            records = pdf[list(agg.fields)].to_dict("records")
            for i in range(n):
                if not np.isnan(key[i]) and key[i] < best:
                    best, chosen = key[i], {f: _plain(records[i][f]) for f in agg.fields}
                rows_best.append(chosen)
            for f in agg.fields:
                out[f"{agg.name}_{f}"] = [r[f] if r else None for r in rows_best]
            new_acc[agg.name] = {"k": float(best), "row": chosen} if chosen else None
    return out, new_acc


def running_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   aggs: Sequence[Agg]) -> DataFrame:
    """Append-mode stream of ``df`` rows with their running aggregates added."""
    ship_package(df.sparkSession)
    use_rocksdb(df.sparkSession)
    keys, order = list(keys), list(order)
    schema = _output_schema(df, aggs)
    names = [f.name for f in schema.fields]

    def update(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        acc = json.loads(state.get[0]) if state.exists else {}
        chunks = list(frames)
        pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
        if pdf.empty:
            return
        if len(order) == 1:
            ordered = pdf[order[0]].is_monotonic_increasing
        else:
            ordered = False
        if not ordered:
            pdf = pdf.sort_values(order, kind="stable")
        pdf = pdf.reset_index(drop=True)
        out, acc = _apply(pdf, aggs, acc)
        state.update((json.dumps(acc),))
        yield out[names]

    return df.groupBy(*keys).applyInPandasWithState(
        update, schema, T.StructType([T.StructField("acc", T.StringType())]), "append",
        GroupStateTimeout.NoTimeout)


def running_in_batches(stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                       aggs: Sequence[Agg], path: str, checkpoint: str, buckets: int = 16,
                       trigger: dict | None = None, bucket_rows: int = scan.DEFAULT_BUCKET_ROWS,
                       then: Callable[[DataFrame, int], DataFrame] | None = None):
    """Per-record running aggregates of a stream, each micro-batch run as a table.

    Every micro-batch goes through ``scan.running_with_state``, seeded with the
    per-key state its predecessor left, so a hot key is split over ranges within
    the batch exactly as on a table, and all work stays in the JVM. The state is
    a bucketed, versioned table under ``path/state``; rows are written to
    ``path/rows/batch=<id>``. Both are rewritten whole by a retried batch, so the
    output is exactly once across failures and restarts. ``then(rows, version)``,
    if given, turns the batch's rows into the rows written (a second scan with
    its own state, for example).
    """
    keys, order = list(keys), list(order)
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store = VersionedBuckets(spark, f"{path}/state", keys, buckets)
        version = batch_id + 1
        state = store.state(version)
        batch = batch.persist()
        try:
            # One pass gives both the bucket sizing and the state buckets touched.
            row = batch.agg(*scan.order_stats_columns(order[0]),
                            F.collect_set(store.bucket()).alias("touched")).first()
            touched = sorted(row["touched"])
            previous = store.read(state, touched)
            rows, after = scan.running_with_state(batch, keys, order, aggs, initial=previous,
                                                  bucket_rows=bucket_rows,
                                                  stats=scan.stats_from_row(row))
            if then is not None:
                rows = then(rows, version)
            rows.write.mode("overwrite").parquet(f"{path}/rows/batch={batch_id}")
            store.write(after, version, touched, state)
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def global_running_stage(path: str, order: Sequence[str], aggs: Sequence[Agg],
                         bucket_rows: int = scan.GLOBAL_BUCKET_ROWS):
    """A ``then`` step for ``running_in_batches``: running aggregates over all rows
    (one global group) in ``order``, carried between micro-batches in a one-row
    state stored per batch version under ``path``, so a retried batch finds the
    same carry."""
    def stage(rows: DataFrame, version: int) -> DataFrame:
        spark = rows.sparkSession
        store = VersionedBuckets(spark, path, ["__all"], 1)
        state = store.state(version)
        previous = store.read(state, [0])
        grouped = rows.withColumn("__all", F.lit(0))
        out, after = scan.running_with_state(
            grouped, ["__all"], order, aggs, initial=previous, bucket_rows=bucket_rows,
            min_buckets=spark.sparkContext.defaultParallelism)
        store.write(after, version, [0], state)
        return out.drop("__all")
    return stage
