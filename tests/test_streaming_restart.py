"""Stream jobs resume from their checkpoint without losing or repeating rows."""

import os

from pyspark.sql import functions as F

from clickflow.streaming import jobs
from clickflow.plans import word_jobs
from conftest import multiset


def _land_part(spark, sf001, table, order, folder, i, parts=3):
    df = spark.read.parquet(f"{sf001}/{table}.parquet")
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    piece = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
    piece.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_ingest_resumes_without_loss_or_repeat(spark, sf001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 0)
    first = jobs.ingest_page_views(spark, landing, out, file_glob="*.parquet").count()
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 1)
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 2)
    got = jobs.ingest_page_views(spark, landing, out, file_glob="*.parquet")
    want = spark.read.parquet(f"{sf001}/page_views.parquet").where(
        F.col("user_name").isNotNull() & F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
    assert 0 < first < got.count()
    assert multiset(got.toPandas()) == multiset(want.select(*got.columns).toPandas())


def test_stream_word_count_resumes_with_its_word_state(spark, sf001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land_part(spark, sf001, "text_lines", "line_id", landing, 0, parts=2)
    jobs.stream_word_counts(spark, landing, out, file_glob="*.parquet")
    _land_part(spark, sf001, "text_lines", "line_id", landing, 1, parts=2)
    got = jobs.stream_word_counts(spark, landing, out, file_glob="*.parquet")
    want = word_jobs.word_count_sequence(spark, sf001)
    assert multiset(got.toPandas()) == multiset(want.toPandas())


def test_latest_totals_follow_updates_across_restart(spark, sf001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 0)
    jobs.stream_user_click_totals(spark, landing, out, file_glob="*.parquet")
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 1)
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 2)
    got = jobs.stream_user_click_totals(spark, landing, out, file_glob="*.parquet")
    want = spark.read.parquet(f"{sf001}/page_views.parquet").groupBy("user_name").count()
    assert multiset(got.toPandas()) == multiset(want.withColumnRenamed("count", "n").toPandas())


def test_global_leader_stream_carries_across_batches_and_restart(spark, sf001, tmp_path):
    from clickflow.plans import running_jobs
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 0)
    jobs.stream_top_user_counts(spark, landing, out, file_glob="*.parquet")
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 1)
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 2)
    got = jobs.stream_top_user_counts(spark, landing, out, file_glob="*.parquet")
    want = running_jobs.top_user_count_so_far(spark, sf001)
    assert multiset(got.toPandas()) == multiset(want.toPandas())


def test_rolling_files_resume_without_loss_or_repeat(spark, sf001, tmp_path):
    from clickflow.plans import event_jobs
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 0)
    first = jobs.page_views_to_rolling_files(spark, landing, out, file_glob="*.parquet").count()
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 1)
    _land_part(spark, sf001, "page_views", "ingest_seq", landing, 2)
    got = jobs.page_views_to_rolling_files(spark, landing, out, file_glob="*.parquet")
    want = event_jobs.event_lines(spark, sf001).select(F.col("text").alias("line"))
    assert 0 < first < got.count()
    assert multiset(got.toPandas()) == multiset(want.toPandas())


def test_ingest_quarantines_incomplete_rows_with_reasons(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    jobs.ingest_page_views(spark, sf001, out)
    got = spark.read.parquet(f"{out}/quarantine").drop("batch")
    want = jobs.page_view_quarantine(spark, sf001)
    assert multiset(got.select(*want.columns).toPandas()) == multiset(want.toPandas())
    assert {r.reason for r in got.select("reason").distinct().collect()} <= {
        "missing user_name", "missing url", "missing ts_ms"}
