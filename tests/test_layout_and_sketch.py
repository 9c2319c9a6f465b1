"""Partition layout laws, per-partition hooks, and the frequent-item guarantees."""

import collections

from pyspark.sql import functions as F

from clickflow.operators import heavy_hitters as hh
from clickflow.operators import layout, windows
from clickflow.operators.windows import window_counts
from clickflow.plans import event_jobs, page_windows, word_jobs


def test_remainder_routing_of_one_to_nine(spark):
    nums = spark.createDataFrame([(i,) for i in range(1, 10)] + [(-3,), (None,)], "num int")
    placed = layout.partition_custom(nums, layout.remainder_route(F.col("num"), 2, 4), 4)
    assert placed.rdd.getNumPartitions() == 4
    got = {r.num: r.partition for r in placed.collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 0, 5: 1, 6: 0, 7: 1, 8: 0, 9: 1, -3: 3, None: 0}
    sizes = placed.rdd.glom().map(len).collect()
    assert sizes[2] == 0 and sum(sizes) == 11


def test_even_odd_layout_rows_lie_in_their_partition(spark, sf001):
    out = event_jobs.even_odd_layout(spark, sf001)
    physical = out.withColumn("actual", F.spark_partition_id())
    assert physical.where(F.col("actual") != F.col("partition")).count() == 0
    assert physical.where(F.col("partition") == 2).count() == 0


def test_key_by_puts_equal_urls_together(spark, sf001):
    out = event_jobs.views_by_url(spark, sf001)
    per_url = out.groupBy("url").agg(F.countDistinct("partition").alias("p"))
    assert per_url.where(F.col("p") != 1).count() == 0
    assert out.count() == spark.read.parquet(f"{sf001}/page_views.parquet").count()


def test_rebalance_spreads_evenly_or_gathers(spark, sf001):
    out = event_jobs.views_spread(spark, sf001, 4)
    total = out.count()
    shares = [r["count"] / total for r in out.groupBy("partition").count().collect()]
    assert len(shares) == 4 and all(0.2 <= s <= 0.3 for s in shares)
    one = event_jobs.views_spread(spark, sf001, 1)
    assert {r.partition for r in one.select("partition").distinct().collect()} == {0}


def test_lifecycle_hooks_run_once_per_partition(spark, sf001):
    log = layout.lifecycle_log(spark)
    out = event_jobs.event_time_with_lifecycle(spark, sf001, hook_log=log)
    parts = out.rdd.getNumPartitions()
    n = out.count()
    assert n == spark.read.parquet(f"{sf001}/page_views.parquet").count()
    events = collections.Counter(log.value)
    opened = {p for (e, p) in events if e == "open"}
    assert opened == {p for (e, p) in events if e == "close"}
    assert all(c == 1 for c in events.values())
    assert len(opened) <= parts


def _check_guarantee(found, exact, total, min_share, max_error):
    for item, c in exact.items():
        if c >= min_share * total:
            assert item in found, item
    for item, est in found.items():
        assert exact[item] >= (min_share - max_error) * total
        assert abs(est - exact[item]) <= max_error * total


def test_frequent_words_meet_their_bounds(spark, sf001):
    found = {r.word: r.n_est for r in word_jobs.frequent_words(spark, sf001).collect()}
    exact = {r.word: r.n for r in word_jobs.word_totals(spark, sf001).collect()}
    total = sum(exact.values())
    _check_guarantee(found, exact, total, 0.001, 0.0001)


def test_hourly_heavy_urls_meet_their_bounds(spark, sf001):
    found = collections.defaultdict(dict)
    for r in page_windows.hourly_heavy_urls(spark, sf001).collect():
        found[r.window_start][r.url] = r.n_est
    views = spark.read.parquet(f"{sf001}/page_views.parquet").select("url", "ts_ms")
    counts = window_counts(views, "ts_ms", "url", 3_600_000, 1_800_000).collect()
    exact = collections.defaultdict(dict)
    for r in counts:
        exact[r.window_start][r.url] = r.view_count
    for w, per_url in exact.items():
        _check_guarantee(found.get(w, {}), per_url, sum(per_url.values()), 0.01, 0.001)


def test_sketch_keeps_a_hot_item_under_heavy_pruning(spark):
    # One item holds a third of the rows; thousands of rare items force pruning.
    data = [("hot",)] * 3000 + [(f"rare{i}",) for i in range(6000)] + [(None,)] * 120
    df = spark.createDataFrame(data, "item string").repartition(5)
    found = {r.item: r.n_est for r in hh.heavy_hitters(df, "item", 0.01, 0.004).collect()}
    assert set(found) == {"hot", None}
    assert abs(found["hot"] - 3000) <= 0.004 * len(data)


def test_short_windows_of_a_large_table_come_together(spark, monkeypatch):
    """More rows than one task may count, but fewer tasks than there are shuffle partitions."""
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 100)
    views = spark.range(0, 400, 1, 4).select((F.col("id") % 100 * 1000).alias("ts_ms"), (F.col("id") % 3).cast("string").alias("url"))
    pairs = windows.short_window_pairs(views, "ts_ms", "url", 10_000, 5_000)
    tasks = pairs.withColumn("task", F.spark_partition_id()).groupBy("window_start", "url").agg(
        F.count_distinct("task").alias("tasks"), F.count(F.lit(1)).alias("n")).collect()
    assert sum(r.n for r in tasks) == 800 and {r.tasks for r in tasks} == {1}
