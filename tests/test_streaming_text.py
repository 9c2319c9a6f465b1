"""Line streams: text files landing in a folder, and arrival-time windows."""

import os

from pyspark.sql import functions as F

from clickflow.operators import scan
from clickflow.plans import word_jobs
from clickflow.streaming import io, jobs
from clickflow.streaming.running import running_stream
from clickflow.functions.text import tokens
from conftest import multiset


def test_text_file_stream_word_counts_equal_table(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line_id", "line")
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
    step = (hi - lo) // 3 + 1
    landing = str(tmp_path / "landing")
    for i in range(3):
        piece = lines.where((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step))
        piece.select("line").coalesce(1).write.text(os.path.join(landing, f"f{i}"))
    stream = io.text_line_stream(spark, landing, 1)
    # Text files carry no line numbers; only the multiset of (word, n) is fixed.
    toks = stream.select("file_name", F.explode(tokens("line")).alias("word"))
    counted = running_stream(toks, ["word"], ["file_name"], [scan.count("n")]).select("word", "n")
    out = str(tmp_path / "out")
    q = io.append_to_table(counted, out, str(tmp_path / "ckpt"))
    q.awaitTermination(600)
    assert q.exception() is None
    want = word_jobs.word_count_sequence(spark, sf001)
    assert multiset(spark.read.parquet(out).toPandas()) == multiset(want.toPandas())


def test_arrival_windows_stream_equals_table(spark, sf001):
    got = jobs.stream_arrival_window_word_counts(spark, sf001)
    want = word_jobs.arrival_window_word_counts(spark, sf001)
    assert multiset(got.toPandas()) == multiset(want.toPandas())


def test_lines_of_one_file_are_split_by_several_tasks(spark):
    lines = spark.range(200).select(F.col("id").alias("line_id"), F.lit("a b a").alias("line")).coalesce(1)
    found = jobs.spread_tokens(lines).withColumn("task", F.spark_partition_id())
    assert found.select("task").distinct().count() > 1
    assert found.groupBy("pos", "word").count().orderBy("pos").collect() == [(0, "a", 200), (1, "b", 200), (2, "a", 200)]
