"""Stream forms of the running aggregates: equal to the table form, across restarts."""

import os

from clickflow.operators import scan
from clickflow.streaming.running import running_stream
from clickflow.streaming.io import append_to_table, landing_stream
from conftest import multiset


def _land(spark, sf001, folder, table, order, parts, which=None):
    """Split one landed table into ``parts`` files by ranges of its arrival column."""
    df = spark.read.parquet(f"{sf001}/{table}.parquet")
    lo, hi = df.agg({order: "min"}).first()[0], df.agg({order: "max"}).first()[0]
    step = (hi - lo) // parts + 1
    for i in (range(parts) if which is None else which):
        piece = df.where((df[order] >= lo + i * step) & (df[order] < lo + (i + 1) * step))
        piece.coalesce(1).write.parquet(os.path.join(folder, f"{table}-{i}"))


def _run(stream, out, ckpt):
    q = append_to_table(stream, out, ckpt)
    q.awaitTermination(300)
    assert q.exception() is None


PAIR_AGGS = [scan.total("pair_value", "running_sum"), scan.maximum("pair_value", "running_max"),
             scan.minimum("pair_value", "running_min"), scan.first("tag", "first_tag"),
             scan.min_by("pair_value", ["pair_id", "pair_value", "tag"], "lo"),
             scan.max_by("pair_value", ["pair_id", "pair_value", "tag"], "hi"), scan.count("n")]


def test_stream_running_pairs_equal_table_across_restart(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    ckpt = str(tmp_path / "ckpt")
    # Land two files, run, then land the third and resume from the checkpoint.
    _land(spark, sf001, landing, "key_values", "pair_id", 3, which=[0, 1])
    stream = running_stream(landing_stream(spark, landing, "key_values", 1),
                            ["pair_key"], ["pair_id"], PAIR_AGGS)
    out = str(tmp_path / "out")
    _run(stream, out, ckpt)
    _land(spark, sf001, landing, "key_values", "pair_id", 3, which=[2])
    stream = running_stream(landing_stream(spark, landing, "key_values", 1),
                            ["pair_key"], ["pair_id"], PAIR_AGGS)
    _run(stream, out, ckpt)
    got = spark.read.parquet(out)
    table = scan.running(spark.read.parquet(f"{sf001}/key_values.parquet"), ["pair_key"],
                         ["pair_id"], PAIR_AGGS)
    cols = table.columns
    assert multiset(got.select(*cols).toPandas()) == multiset(table.toPandas())


def test_stream_running_user_clicks_equal_table(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, sf001, landing, "page_views", "ingest_seq", 3)
    aggs = [scan.count("n"), scan.first("url", "first_url"), scan.first("ts_ms", "first_ts_ms")]
    views = landing_stream(spark, landing, "page_views", 1).select(
        "ingest_seq", "user_name", "url", "ts_ms")
    out = str(tmp_path / "out")
    _run(running_stream(views, ["user_name"], ["ingest_seq"], aggs), out, str(tmp_path / "ckpt"))
    table = scan.running(spark.read.parquet(f"{sf001}/page_views.parquet").select(
        "ingest_seq", "user_name", "url", "ts_ms"), ["user_name"], ["ingest_seq"], aggs)
    assert multiset(spark.read.parquet(out).toPandas()) == multiset(table.toPandas())


def test_batches_as_tables_equal_table_across_restart(spark, sf001, tmp_path):
    from clickflow.streaming.running import running_in_batches
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, sf001, landing, "key_values", "pair_id", 3, which=[0, 1])
    for which in ([2], None):
        q = running_in_batches(landing_stream(spark, landing, "key_values", 1), ["pair_key"],
                               ["pair_id"], PAIR_AGGS, out, ckpt, buckets=4, bucket_rows=500)
        q.awaitTermination(300)
        assert q.exception() is None
        if which:
            _land(spark, sf001, landing, "key_values", "pair_id", 3, which=which)
    table = scan.running(spark.read.parquet(f"{sf001}/key_values.parquet"), ["pair_key"],
                         ["pair_id"], PAIR_AGGS)
    got = spark.read.parquet(f"{out}/rows").select(*table.columns)
    assert multiset(got.toPandas()) == multiset(table.toPandas())
