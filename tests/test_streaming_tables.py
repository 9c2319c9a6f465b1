"""Stream jobs read whole tables, be they one file or a folder of part files."""

import pytest
from pyspark.sql import functions as F

from clickflow.plans import topic_jobs, word_jobs
from clickflow.streaming import io, jobs
from conftest import multiset


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for table in ("page_views", "text_lines", "profile_changes"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(4000).repartition(4).write.parquet(f"{folder}/{table}.parquet")
    spark.read.parquet(f"{sf001}/user_profiles.parquet").write.parquet(f"{folder}/user_profiles.parquet")
    return folder


def test_rolling_files_hold_every_event_of_all_parts(spark, parts):
    lines = jobs.page_views_to_rolling_files(spark, parts)
    assert lines.count() == spark.read.parquet(f"{parts}/page_views.parquet").count()


def test_stream_word_totals_over_parts(spark, parts):
    got = jobs.stream_word_counts(spark, parts).groupBy("word").agg(F.max("n").alias("n"))
    want = word_jobs.word_totals(spark, parts).toDF("word", "n")
    assert multiset(got.toPandas()) == multiset(want.toPandas())


def test_running_word_counts_follow_line_order_across_files(spark, tmp_path):
    for first in (30, 20, 10, 0):
        lines = spark.range(first, first + 10, 1, 1).select(F.col("id").alias("line_id"), F.lit("a b a").alias("line"))
        lines.write.mode("append").parquet(str(tmp_path / "text_lines.parquet"))
    got = jobs.stream_running_word_counts(spark, str(tmp_path)).where("word = 'a'").orderBy("line_id", "pos")
    assert [r.n for r in got.collect()] == list(range(1, 81))


def test_a_query_still_running_at_the_timeout_raises(spark, tmp_path):
    endless = spark.readStream.format("rate").load().writeStream.format("noop")
    query = endless.option("checkpointLocation", str(tmp_path / "c")).start()
    with pytest.raises(TimeoutError):
        io.finish(query, 1)
    assert not query.isActive


def test_line_feed_inside_a_click_time_does_not_parse(spark):
    # Made-up records: the first has a line feed before the closing brace.
    values = [b"Event{user=U, url=./a, timestamp=2025-03-10 00:00:02.05\n}",
              b"Event{user=U, url=./a, timestamp=2025-03-10 00:00:02.05}"]
    rows = spark.createDataFrame([(bytearray(v),) for v in values], "msg_value binary")
    assert [r.parsed for r in topic_jobs.parse_clicks(rows).collect()] == [False, True]
