"""Watermarked window streams: late rows, closed windows, keyed reports."""

import os

from pyspark.sql import functions as F

from clickflow.plans import page_windows as pw
from clickflow.streaming import io, keyed
from clickflow.streaming import windows as sw
from conftest import multiset


def _write(spark, folder, i, rows):
    df = spark.createDataFrame(rows, "ingest_seq long, view_id long, user_name string, url string, "
                                     "ts_ms long, received_at timestamp")
    df.coalesce(1).write.parquet(os.path.join(folder, f"b{i:02d}"))


def test_late_rows_follow_the_watermark_of_earlier_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    batches = [[("a", 101_000), ("a", 120_000)], [("late1", 102_000)], [("late2", 103_000)],
               [("half", 117_000)], [("z", 200_000)]]
    seq = 0
    for i, rows in enumerate(batches):
        out = []
        for url, ts in rows:
            seq += 1
            out.append((seq, seq, "u", url, ts, None))
        _write(spark, landing, i, out)
    views = io.landing_stream(spark, landing, "page_views", 1)
    counts = sw.windowed_counts(views, "ts_ms", "url", 10_000, 5_000, 0).drop("end_time")
    out = str(tmp_path / "out")
    q = io.append_to_table(counts, out, str(tmp_path / "ckpt"))
    q.awaitTermination(300)
    assert q.exception() is None
    got = sorted((r.url, r.window_end) for r in spark.read.parquet(out).collect())
    # The first late row arrives right after the watermark moved and still counts;
    # the second comes a batch later and is dropped; the half-late row counts only
    # in its open window; the sentinel closes the rest and is not itself emitted.
    assert got == sorted([("a", 105_000), ("a", 110_000), ("a", 125_000), ("a", 130_000),
                          ("late1", 105_000), ("late1", 110_000), ("half", 125_000)])


def test_keyed_reports_equal_table_reports_of_closed_windows(spark, sf001, tmp_path):
    views = io.landing_stream(spark, sf001, "page_views", 1, file_glob="page_views.parquet")
    counts = sw.windowed_counts(views, "ts_ms", "url", 3_600_000, 1_800_000, 0)
    out = str(tmp_path / "out")
    q = io.append_to_table(keyed.top_n_reports(counts, 2), out, str(tmp_path / "ckpt"))
    q.awaitTermination(600)
    assert q.exception() is None
    got = spark.read.parquet(out)
    last = spark.read.parquet(f"{sf001}/page_views.parquet").agg(F.max("ts_ms")).first()[0]
    want = pw.render_top_report(pw.hourly_top_urls(spark, sf001)).where(F.col("window_end") <= last)
    assert multiset(got.toPandas()) == multiset(want.select("window_end", "report").toPandas())


def test_window_aggregate_on_a_table_and_on_a_stream(spark, sf001, tmp_path):
    def finish(url, start, end, values):
        return [url.alias("url"), start.alias("window_start"), values[0].alias("view_count")]

    table = keyed.window_aggregate(spark.read.parquet(f"{sf001}/page_views.parquet"), "url",
                                   "ts_ms", 3_600_000, 1_800_000, [F.count(F.lit(1))], finish)
    stream = sw.with_event_time(
        io.landing_stream(spark, sf001, "page_views", 1, file_glob="page_views.parquet"), "ts_ms")
    streamed = keyed.window_aggregate(stream, "url", "ts_ms", 3_600_000, 1_800_000,
                                      [F.count(F.lit(1))], finish)
    out = str(tmp_path / "out")
    q = io.append_to_table(streamed, out, str(tmp_path / "ckpt"))
    q.awaitTermination(600)
    assert q.exception() is None
    last = spark.read.parquet(f"{sf001}/page_views.parquet").agg(F.max("ts_ms")).first()[0]
    closed = table.where(F.col("window_start") + 3_600_000 <= last)
    assert multiset(spark.read.parquet(out).toPandas()) == multiset(closed.toPandas())
