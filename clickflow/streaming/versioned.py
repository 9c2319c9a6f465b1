"""Tables kept as hash buckets of a key with one folder per version of each bucket.

Micro-batch ``v`` rewrites only the buckets it touches, into
``data/version=v/bucket=b``, then records the bucket-to-version map of the new
state in ``versions/batch=v``. A retried batch rewrites exactly its own folders;
a restarted query reads the last map recorded before its batch. Readers read
one folder per bucket, so no file is ever rewritten in place.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import use_rocksdb


class VersionedBuckets:
    """Bucketed, versioned storage for a table keyed by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    def bucket(self) -> Column:
        """Bucket of a row: hash of its key columns (nulls included) modulo the count."""
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]),
                      F.lit(self.buckets)).cast("int")

    def _recorded(self) -> list[int]:
        """The versions recorded so far (the names of their folders on the file system)."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        return [int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")]

    def exists(self) -> bool:
        """Whether any version has been recorded."""
        return bool(self._recorded())

    def state(self, before: int) -> dict[int, int]:
        """Bucket -> version of the last recorded state before version ``before``. Only that
        record is read, so a batch takes no longer the more there were before it."""
        earlier = [version for version in self._recorded() if version < before]
        if not earlier:
            return {}
        last = self.spark.read.schema("bucket int, version long").parquet(f"{self.path}/versions/batch={max(earlier)}")
        return {r.bucket: r.version for r in last.collect()}

    def read(self, state: dict[int, int], buckets: Sequence[int] | None = None) -> DataFrame | None:
        """The rows of ``buckets`` (all when None) in ``state``; None when there are none."""
        wanted = sorted(state) if buckets is None else [b for b in buckets if b in state]
        paths = [f"{self.path}/data/version={state[b]}/bucket={b}" for b in wanted]
        return self.spark.read.parquet(*paths) if paths else None

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets holding ``rows`` (at most ``buckets`` numbers reach the driver)."""
        return sorted(r.b for r in rows.select(self.bucket().alias("b")).distinct().collect())

    def write(self, rows: DataFrame, version: int, touched: Sequence[int],
              state: dict[int, int]) -> None:
        """Store ``rows`` (the full new contents of the ``touched`` buckets) as ``version``."""
        (rows.withColumn("bucket", self.bucket()).write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.path}/data/version={version}"))
        new_state = dict(state)
        new_state.update({b: version for b in touched})
        pointer = self.spark.createDataFrame(sorted(new_state.items()), "bucket int, version long")
        pointer.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/batch={version}")


def merge_latest(store: VersionedBuckets, updates: DataFrame, version: int) -> None:
    """Replace the rows of ``updates``' keys (nulls included) by ``updates`` as ``version``."""
    state = store.state(version)
    updates = updates.persist()
    try:
        touched = store.touched(updates)
        current = store.read(state, touched)
        if current is not None:
            same = None
            for k in store.keys:
                cond = current[k].eqNullSafe(updates[k])
                same = cond if same is None else same & cond
            kept = current.join(updates, same, "left_anti")
            updates_all = kept.select(*updates.columns).unionByName(updates)
        else:
            updates_all = updates
        store.write(updates_all, version, touched, state)
    finally:
        updates.unpersist()


def latest_values_stream(aggregated: DataFrame, store: VersionedBuckets, checkpoint: str,
                         trigger: dict | None = None):
    """Keep the latest value per key of a streaming aggregation (update mode) in ``store``.

    Spark's state store holds the running aggregate; each micro-batch brings the
    keys whose value changed, and only their buckets are rewritten.
    """
    use_rocksdb(aggregated.sparkSession)
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Dealt out anew, as Spark can't reuse a stored batch that is still in the order of its sort.
        merge_latest(store, batch.repartition(*store.keys), batch_id + 1)

    return (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
