"""Streams over files in any order: nothing lost, every window emitted once."""

import pytest
from conftest import data_dir, multiset
from pyspark.sql import functions as F

from clickflow.plans import enrich_jobs, page_windows, topic_jobs, word_jobs
from clickflow.streaming import io, jobs
from clickflow.streaming import windows as sw

ORDERS = {"page_views": "ingest_seq", "text_lines": "line_id", "topic_messages": "msg_ts",
          "visits": "visit_id", "profile_changes": "change_id"}


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory):
    """The tables with their rows dealt out to four part files at random."""
    folder = str(tmp_path_factory.mktemp("shuffled"))
    for table in ORDERS:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        rows.repartition(4, F.rand(3)).sortWithinPartitions(F.rand(4)).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.fixture(scope="module")
def in_order(spark, tmp_path_factory):
    """Page views in three files that land one after the other, copies of a row together."""
    folder = str(tmp_path_factory.mktemp("in_order"))
    views = spark.read.parquet(f"{data_dir('sf0.001')}/page_views.parquet")
    low, high = views.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    for i in range(3):
        part = F.floor((F.col("ingest_seq") - low) * 3 / (high - low + 1)) == i
        views.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/page_views.parquet")
    return folder


@pytest.mark.parametrize("stream, table", [
    (jobs.stream_sliding_top_urls, page_windows.on_time_top_urls),
    (jobs.stream_topic_top_urls, topic_jobs.topic_hourly_top_urls),
    (jobs.stream_arrival_window_word_counts, word_jobs.arrival_window_word_counts),
    (jobs.stream_late_pairs, page_windows.dropped_late_pairs),
    (jobs.stream_enriched_visits, enrich_jobs.enriched_visits),
    (jobs.stream_deferred_visits, enrich_jobs.deferred_visits),
    (jobs.keyed_top_url_reports, lambda spark, base: page_windows.render_top_report(page_windows.hourly_top_urls(spark, base))),
], ids=lambda f: f.__name__)
def test_stream_over_shuffled_files_equals_the_table_job(spark, shuffled, stream, table):
    found, expected = stream(spark, shuffled), table(spark, data_dir("sf0.001"))
    assert found.columns == expected.columns
    assert multiset(found.toPandas()) == multiset(expected.toPandas())


def hourly_reports(spark, base):
    pairs = page_windows.wm.windows_with_lateness(
        spark.read.parquet(f"{base}/page_views.parquet"), "ingest_seq", "ts_ms", 3_600_000, 1_800_000).where("not dropped")
    counts = pairs.groupBy("window_start", "window_end", "url").agg(F.count(F.lit(1)).alias("view_count"))
    return page_windows.render_top_report(page_windows.win.top_n(counts, "window_start", "url", "view_count", 2))


def test_reports_in_one_batch_or_three(spark, shuffled, in_order):
    """The greatest time so far crosses from batch to batch."""
    expected = multiset(hourly_reports(spark, shuffled).toPandas())
    assert multiset(jobs.on_time_url_reports(spark, shuffled).toPandas()) == expected
    assert multiset(jobs.on_time_url_reports(spark, in_order, max_files=1).toPandas()) == expected


def test_late_and_timely_pairs_in_three_batches(spark, in_order, tmp_path):
    late = jobs.stream_late_pairs(spark, in_order, str(tmp_path), max_files=1)
    assert multiset(late.toPandas()) == multiset(page_windows.dropped_late_pairs(spark, in_order).toPandas())
    kept = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/on_time")
    views = spark.read.parquet(f"{in_order}/page_views.parquet").where("ts_ms is not null")
    assert kept.count() + late.count() == 2 * views.count()


def test_rows_dropped_by_the_watermark_raise(spark, shuffled, tmp_path):
    """Read file by file, a stream that allows no disorder loses late rows; it must say so."""
    views = io.landing_stream(spark, f"{shuffled}/page_views.parquet", "page_views", 1)
    counts = sw.windowed_counts(views, "ts_ms", "url", 10_000, 5_000, 0)
    with pytest.raises(RuntimeError, match="dropped"):
        io.finish(io.append_to_table(counts, str(tmp_path / "out"), str(tmp_path / "ckpt")))
