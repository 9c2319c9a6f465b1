"""Frequent items with bounded error, for inputs too large to count exactly.

Each task keeps a Misra-Gries summary (Misra and Gries, 1982) of the items it
reads, per group: at most ``k`` counters, every estimate below the true count by
at most ``n / (k + 1)`` for ``n`` items read. Summaries are mergeable (Agarwal et
al., "Mergeable Summaries", 2012): adding the counters of all tasks gives an
estimate below the true count by at most ``N / (k + 1)`` over the whole input.
So only ``k`` rows per task and group cross the shuffle, however many distinct
items there are, and Spark merges them with an ordinary ``groupBy``.

The per-task summary runs on Arrow batches (``mapInArrow``) with Arrow's hash
aggregation; the merge, the totals and the threshold are Spark expressions.
"""

from __future__ import annotations

import math
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.session import ship_package


def _prune(acc: pa.Table, k: int) -> pa.Table:
    """Subtract each group's (k+1)-th largest counter and drop the non-positive ones."""
    sizes = acc.group_by("g").aggregate([([], "count_all")])
    if pc.max(sizes["count_all"]).as_py() <= k:
        return acc
    pdf = acc.to_pandas()
    pdf = pdf.sort_values(["g", "c"], ascending=[True, False], kind="stable")
    rank = pdf.groupby("g", sort=False).cumcount()
    cut = pdf.loc[rank == k, ["g", "c"]].rename(columns={"c": "d"})
    pdf = pdf.merge(cut, on="g", how="left")
    pdf["c"] = pdf["c"] - pdf["d"].fillna(0).astype("int64")
    pdf = pdf.loc[pdf["c"] > 0, ["g", "item", "c"]]
    return pa.Table.from_pandas(pdf, schema=_ACC, preserve_index=False)


_ACC = pa.schema([("g", pa.int64()), ("item", pa.string()), ("c", pa.int64())])


def _merge(acc: pa.Table | None, pending: list[pa.RecordBatch], k: int) -> pa.Table:
    """Fold buffered batches into the summary with Arrow's hash aggregation."""
    counts = (pa.Table.from_batches(pending).group_by(["g", "item"])
              .aggregate([([], "count_all")]))
    counts = pa.table({"g": counts["g"], "item": counts["item"],
                       "c": counts["count_all"].cast(pa.int64())}, schema=_ACC)
    if acc is not None and acc.num_rows:
        both = pa.concat_tables([acc, counts]).group_by(["g", "item"]).aggregate([("c", "sum")])
        counts = pa.table({"g": both["g"], "item": both["item"], "c": both["c_sum"]},
                          schema=_ACC)
    return _prune(counts, k)


def _summaries(k: int, buffer_rows: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: pa.Table | None = None
        pending: list[pa.RecordBatch] = []
        buffered = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pending.append(batch)
            buffered += batch.num_rows
            if buffered >= buffer_rows:
                acc, pending, buffered = _merge(acc, pending, k), [], 0
        if pending:
            acc = _merge(acc, pending, k)
        if acc is not None:
            out = acc.rename_columns(["g", "item", "est"])
            yield from out.to_batches()
    return summarize


def heavy_hitters(df: DataFrame, item: str, min_share: float, max_error: float,
                  group: str | None = None, estimate: str = "n_est",
                  buffer_rows: int = 500_000) -> DataFrame:
    """Items whose share of their group is at least ``min_share``, with estimates.

    Returns every item with count >= ``min_share * N`` and none below
    ``(min_share - max_error / 2) * N``, each estimate at most ``max_error / 2 * N``
    below the true count and never above it (``N`` the rows of the group). ``group`` must be a bigint
    column (for example a window start); without it the whole input is one group.
    Null is an item like any other. A task buffers up to ``buffer_rows`` rows
    between merges into its summary, which bounds its memory.
    """
    if not 0 < max_error < min_share:
        raise ValueError("need 0 < max_error < min_share")
    # k counters bound the underestimate by N/(k+1) <= max_error/2 * N, so the
    # threshold min_share - max_error/2 separates the two bands.
    k = math.ceil(2.0 / max_error)
    threshold = min_share - max_error / 2.0
    ship_package(df.sparkSession)
    g = F.col(group).cast("bigint") if group else F.lit(0).cast("bigint")
    rows = df.select(g.alias("g"), F.col(item).cast("string").alias("item"))
    schema = T.StructType([
        T.StructField("g", T.LongType()), T.StructField("item", T.StringType()),
        T.StructField("est", T.LongType())])
    summaries = rows.mapInArrow(_summaries(k, buffer_rows), schema)
    merged = summaries.groupBy("g", "item").agg(F.sum("est").alias("est"))
    # Group sizes are counted on the JVM side from the same input.
    totals = rows.groupBy("g").agg(F.count(F.lit(1)).alias("n_total"))
    if group is None:
        totals = F.broadcast(totals)  # exactly one row
    found = (merged.join(totals, "g")
             .where(F.col("est") >= F.lit(threshold) * F.col("n_total")))
    out = found.select(F.col("g").alias(group or "g"), F.col("item").alias(item),
                       F.col("est").alias(estimate))
    return out if group else out.drop("g")
