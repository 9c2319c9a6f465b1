"""Generators, connector frames, JDBC key ranges, and idempotent upserts."""

import os

from pyspark.sql import functions as F

from clickflow.plans import enrich_jobs
from clickflow.sources import generate, jdbc, kafka
from clickflow.streaming import dimension as dim
from clickflow.streaming.io import landing_stream, read_lines
from clickflow.plans.word_jobs import count_words, tokenize
from conftest import multiset

USERS, URLS = ["ida", "otto", "uma"], ["./start", "./help"]


def test_generated_clicks_are_repeatable_and_in_domain(spark):
    a = generate.generate_clicks(spark, 500, USERS, URLS, partitions=3)
    b = generate.generate_clicks(spark, 500, USERS, URLS, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert {r.user for r in a.collect()} == set(USERS)
    assert {r.url for r in a.collect()} <= set(URLS)
    small = generate.generate_clicks(spark, 50, ["ann", "lee"], ["./name", "./cart"], seed=7)
    assert {r.user for r in small.collect()} <= {"ann", "lee"}


def test_key_range_predicates_cover_every_key_once():
    preds = jdbc.key_range_predicates("userId", ["u1", "u5"])
    assert preds == ["userId < 'u1'", "userId >= 'u1' AND userId < 'u5'", "userId >= 'u5'",
                     "userId IS NULL"]
    assert jdbc.key_range_predicates("k", ["o'x"])[0] == "k < 'o''x'"


def test_kafka_frames_round_trip(spark):
    # Made-up connector rows, shaped as the Kafka source delivers them.
    raw = spark.createDataFrame(
        [(None, bytearray(b"Event{user=a, url=b, timestamp=1970-01-01 00:00:01.0}"), "clicks", 3,
          17, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    recs = kafka.from_kafka_frame(raw)
    assert recs.columns == ["topic_partition", "msg_offset", "msg_key", "msg_value", "msg_ts",
                            "topic"]
    assert kafka.to_kafka_frame(recs).columns == ["key", "value"]
    assert isinstance(kafka.kafka_available(spark), bool)


def test_text_files_read_back_as_lines(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line")
    folder = str(tmp_path / "text")
    # Line feeds inside a line would split it on reading back; the landed lines have none.
    lines.coalesce(3).write.text(folder)
    back = read_lines(spark, folder)
    assert back.count() == lines.count()
    a = count_words(tokenize(back.withColumn("line_id", F.lit(0))))
    b = count_words(tokenize(lines.withColumn("line_id", F.lit(0))))
    assert multiset(a.toPandas()) == multiset(b.toPandas())


def test_upserts_are_idempotent_and_ignore_stale_replays(spark, tmp_path):
    users = spark.createDataFrame([("u1", "Ann", "F", 30), ("u2", "Bo", None, None)],
                                  "user_id string, user_name string, user_sex string, user_age int")
    schema = "change_id long, user_id string, user_sex string, user_age int, changed_ms long"
    table = dim.UpsertTable(spark, str(tmp_path / "t"), buckets=4)
    table.initialize(users)
    first = spark.createDataFrame([(1, "u1", "M", 31, 0), (2, "u3", None, 5, 0),
                                   (3, "u1", "X", None, 0), (None, None, "Z", 1, 0)], schema)
    table.merge(first, 1)
    table.merge(first, 1)  # a retried batch
    second = spark.createDataFrame([(1, "u1", "M", 31, 0), (4, "u2", "F", 22, 0)], schema)
    table.merge(second, 2)
    got = sorted(tuple(r)[:4] for r in table.read().collect())
    assert got == [("u1", "Ann", "X", None), ("u2", "Bo", "F", 22), ("u3", None, None, 5)]


def test_upsert_stream_matches_table_form(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    changes = spark.read.parquet(f"{sf001}/profile_changes.parquet")
    lo, hi = changes.agg(F.min("change_id"), F.max("change_id")).first()
    step = (hi - lo) // 3 + 1
    for i in range(3):
        piece = changes.where((F.col("change_id") >= lo + i * step)
                              & (F.col("change_id") < lo + (i + 1) * step))
        piece.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    table = dim.UpsertTable(spark, str(tmp_path / "t"), buckets=8)
    table.initialize(spark.read.parquet(f"{sf001}/user_profiles.parquet"))
    q = dim.upsert_stream(landing_stream(spark, landing, "profile_changes", 1), table,
                          str(tmp_path / "ckpt"))
    q.awaitTermination(600)
    assert q.exception() is None
    got = table.read().select("user_id", "user_name", "user_sex", "user_age")
    want = enrich_jobs.upserted_profiles(spark, sf001)
    assert multiset(got.toPandas()) == multiset(want.toPandas())


def test_each_batch_reads_the_table_afresh(spark, tmp_path):
    from clickflow.operators.enrich import lookup_latest
    visits_dir, users_dir = str(tmp_path / "visits"), str(tmp_path / "users")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    vschema = "visit_id long, user_id string, user_name string, ts_ms long"
    uschema = "user_id string, user_name string, user_sex string, user_age int"

    def users(rows, version):
        spark.createDataFrame(rows, uschema).write.parquet(f"{users_dir}/v{version}")
        return f"{users_dir}/v{version}"

    current = {"path": users([("u1", "A", "F", 30), ("u2", "B", "M", 40)], 1)}

    def read_users(session):
        return session.read.parquet(current["path"])

    def enrich(batch, table):
        return lookup_latest(batch, table, "user_id", ["user_sex", "user_age"],
                             {"user_sex": "", "user_age": 0})

    def run():
        q = dim.enrich_with_fresh_table(landing_stream(spark, visits_dir, "visits", 1), read_users,
                                        enrich, out, ckpt, interval=None)
        q.awaitTermination(300)
        assert q.exception() is None

    spark.createDataFrame([(1, "u1", "a", 1), (2, "u2", "b", 2)], vschema).write.parquet(
        f"{visits_dir}/p0")
    run()
    # The user table changes: u1 is updated and u2 deleted before the next visits land.
    current["path"] = users([("u1", "A", "F", 31)], 2)
    spark.createDataFrame([(3, "u1", "a", 3), (4, "u2", "b", 4)], vschema).write.parquet(
        f"{visits_dir}/p1")
    run()
    got = sorted((r.visit_id, r.user_sex, r.user_age) for r in spark.read.parquet(out).collect())
    assert got == [(1, "F", 30), (2, "M", 40), (3, "F", 31), (4, "", 0)]


def test_click_stream_emits_clicks_from_the_given_lists(spark, tmp_path):
    import time
    stream = generate.click_stream(spark, USERS, URLS, rows_per_second=20)
    q = (stream.writeStream.format("memory").queryName("generated_clicks")
         .option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(processingTime="1 second").start())
    deadline = time.time() + 120
    try:
        while time.time() < deadline and spark.table("generated_clicks").count() < 20:
            time.sleep(0.5)
    finally:
        q.stop()
    rows = spark.table("generated_clicks").collect()
    assert len(rows) >= 20
    assert {r.user for r in rows} <= set(USERS)
    assert {r.url for r in rows} <= set(URLS)
    again = generate.generate_clicks(spark, 1, USERS, URLS).collect()[0]
    assert (again.user, again.url) == next((r.user, r.url) for r in rows if r.seq == 0)
