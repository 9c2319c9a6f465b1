"""Labelled fan-out outputs and periodic snapshots of the user table."""

from pyspark.sql import functions as F

from clickflow.streaming import jobs


def test_fan_out_labels_receive_every_event(spark, sf001):
    got = {r.label: r.rows for r in jobs.page_view_fan_out(spark, sf001).collect()}
    views = spark.read.parquet(f"{sf001}/page_views.parquet")
    assert got["events"] == views.count()
    assert got["text"] == views.count()
    assert got["url_views"] == views.select("url").distinct().count()
    assert got["topic"] == spark.read.parquet(f"{sf001}/topic_messages.parquet").count()


def test_each_poll_is_a_complete_snapshot(spark, sf001):
    snaps = jobs.poll_user_table(spark, sf001, interval="1 second", polls=2)
    users = spark.read.parquet(f"{sf001}/user_profiles.parquet")
    per_poll = {r.poll: r["count"] for r in snaps.groupBy("poll").count().collect()}
    assert len(per_poll) >= 2
    assert set(per_poll.values()) == {users.count()}
    assert snaps.where(F.col("user_age").isNull()).count() == 0


def test_rolling_files_are_written_without_a_sort(spark, sf001):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    spark.conf.unset(name)
    lines = jobs.page_views_to_rolling_files(spark, sf001)
    assert lines.count() == spark.read.parquet(f"{sf001}/page_views.parquet").count()
    # Spark sorts a task's rows by folder first unless it may keep several files open.
    assert int(spark.conf.get(name)) > 0
