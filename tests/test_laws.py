"""Laws that tie the jobs together: last running values, totals, window sums."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickflow.plans import page_windows as pw
from clickflow.plans import running_jobs as rj
from clickflow.plans import word_jobs as wj
from conftest import multiset


def test_last_running_count_equals_the_total(spark, sf001):
    last = rj.user_click_counts(spark, sf001).groupBy("user_name").agg(F.max("n").alias("n"))
    assert multiset(last.toPandas()) == multiset(rj.user_click_totals(spark, sf001).toPandas())
    last = rj.url_view_counts(spark, sf001).groupBy("url").agg(F.max("n").alias("n"))
    assert multiset(last.toPandas()) == multiset(rj.url_view_totals(spark, sf001).toPandas())
    last = wj.running_word_counts(spark, sf001).groupBy("word").agg(F.max("n").alias("n"))
    assert multiset(last.toPandas()) == multiset(wj.word_totals(spark, sf001).toPandas())


def test_totals_add_up(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/page_views.parquet").count()
    assert rj.user_click_totals(spark, sf001).agg(F.sum("n")).first()[0] == rows
    timed = spark.read.parquet(f"{sf001}/page_views.parquet").where(F.col("ts_ms").isNotNull()).count()
    assert pw.sliding_url_counts(spark, sf001).agg(F.sum("view_count")).first()[0] == 2 * timed
    tokens = wj.line_tokens(spark, sf001).count()
    assert wj.word_totals(spark, sf001).agg(F.sum("n")).first()[0] == tokens


def test_rank_one_is_never_below_rank_two(spark, sf001):
    top = pw.ten_second_top_urls(spark, sf001)
    pairs = (top.groupBy("window_start")
             .agg(F.max(F.when(F.col("rank") == 1, F.col("view_count"))).alias("a"),
                  F.max(F.when(F.col("rank") == 2, F.col("view_count"))).alias("b")))
    assert pairs.where(F.col("a") < F.col("b")).count() == 0


def test_dropped_pairs_explain_the_on_time_counts(spark, sf001):
    counts = pw.sliding_url_counts(spark, sf001)
    dropped = (pw.dropped_late_pairs(spark, sf001)
               .groupBy("window_start", "url").agg(F.count(F.lit(1)).alias("late")))
    d = dropped.withColumnRenamed("window_start", "ws").withColumnRenamed("url", "u")
    same = (counts["window_start"] == d["ws"]) & counts["url"].eqNullSafe(d["u"])
    kept = (counts.join(d, same, "left")
            .select("window_start", "url",
                    (F.col("view_count") - F.coalesce(F.col("late"), F.lit(0))).alias("n"))
            .where(F.col("n") > 0))
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("url").asc_nulls_last())
    top = kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2)
    want = pw.on_time_top_urls(spark, sf001).select("window_start", "url", "view_count")
    assert multiset(top.select("window_start", "url", F.col("n").alias("view_count")).toPandas()) \
        == multiset(want.toPandas())


def test_max_count_never_falls_and_rises_by_one_at_most(spark, sf001):
    out = rj.top_user_count_so_far(spark, sf001)
    w = Window.orderBy("ingest_seq", "user_count")
    steps = out.select((F.col("max_count") - F.lag("max_count").over(w)).alias("d"))
    assert steps.where((F.col("d") < 0) | (F.col("d") > 1)).count() == 0
