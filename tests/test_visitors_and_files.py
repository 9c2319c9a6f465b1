"""Ordered folds, sessions, neighbours, table histories and text files on small made-up rows."""

import math
import random

import pytest
from conftest import multiset, rows
from pyspark.sql import functions as F

from clickflow.operators import scan, sequence
from clickflow.operators.reduce import fold_in_order
from clickflow.plans import enrich_jobs, visitor_jobs, word_jobs


def test_fold_takes_functions_that_depend_on_the_order(spark):
    """Neither associative nor commutative, with a busy key over many batches, and a null key."""
    draw = random.Random(1)
    data = [(i, draw.choice(["hot", "hot", "a", None]), draw.randint(0, 9)) for i in range(500)]
    fn = lambda folded, item: (item[0], (3 * folded[1] - item[1]) % 1009)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    try:
        df = spark.createDataFrame(data, "i long, k string, v long").select("*", F.col("i").alias("last"))
        found = {r.i: (r.last, r.v) for r in fold_in_order(df.repartition(7), ["k"], ["i"], ["last", "v"], fn).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    state = {}
    for i, k, v in data:
        state[k] = fn(state[k], (i, v)) if k in state else (i, v)
        assert found[i] == state[k]


def test_callers_function_folds_user_pairs(spark, sf001):
    """A fold that keeps the greater number never leaves one."""
    found = visitor_jobs.folded_user_clicks(spark, sf001, lambda folded, pair: max(folded, pair))
    assert found.select("n").distinct().collect() == [(1,)]


@pytest.mark.parametrize("pause", [1, 7, 30])
def test_sessions_of_a_busy_key(spark, pause):
    draw = random.Random(pause)
    data = [(draw.choice(["hot", "hot", "b", None]), draw.randint(-200, 200)) for _ in range(150)] + [("c", None)]
    expected = []
    for key in {k for k, _ in data}:
        times = sorted(t for k, t in data if k == key and t is not None)
        for before, t in zip([None, *times], times):
            if before is None or t - before > pause:
                expected.append([key, t, t, 0])
            expected[-1][2:] = [t, expected[-1][3] + 1]
    found = sequence.sessions(spark.createDataFrame(data, "k string, t long"), "k", "t", pause)
    assert sorted(rows(found), key=str) == sorted(map(tuple, expected), key=str)


def test_neighbours_cross_ranges(spark):
    data = [(i, "hot" if i % 3 else None, i * i) for i in range(300)]
    found = sequence.with_previous(spark.createDataFrame(data, "i long, k string, v long"), ["k"], ["i"], ["v"], "p", bucket_rows=20)
    expected = [(i, k, v, next((data[j][2] for j in range(i - 1, -1, -1) if data[j][1] == k), None)) for i, k, v in data]
    assert [(r.i, r.k, r.v, r.p.v if r.p else None) for r in found.orderBy("i").collect()] == expected


def test_neighbours_take_ranges_of_another_table(spark):
    """Ranges measured on rows that repeat and reach further, as in a feed with resent views."""
    data = [(i, "hot" if i % 3 else None, i * i) for i in range(300)]
    df = spark.createDataFrame(data, "i long, k string, v long")
    ranges = scan.plan_buckets(df.union(df).select("i").union(spark.range(290, 400)), "i", 50)
    assert ranges.count > 5
    found = sequence.with_previous(df, ["k"], ["i"], ["v", "k"], "p", ranges=ranges)
    expected = [(i, next((data[j][2:0:-1] for j in range(i - 1, -1, -1) if data[j][1] == k), None)) for i, k, _ in data]
    assert [(r.i, tuple(r.p) if r.p else None) for r in found.orderBy("i").collect()] == expected


def test_funnel_follows_the_steps_in_order(spark):
    """Made-up views: a busy user whose sessions span many half hours, times that tie, and nulls."""
    draw = random.Random(3)
    urls = ["./prod?id=1", "./cart", "./checkout", "./home", None]
    data = [(i, draw.choice(["hot", "hot", "b", "c", None]), draw.choices(urls, [2, 2, 2, 3, 1])[0],
             draw.choice([None, *[draw.randint(-900, 900) * 300_000] * 30])) for i in range(1500)]
    days = {}
    for user in ("hot", "b", "c"):
        before, reached, day = None, 0, None
        for t, _, url in sorted((t, i, url) for i, u, url, t in data if u == user and t is not None):
            if before is None or t - before > visitor_jobs.PAUSE_MS:
                reached, day = 0, days.setdefault(t // visitor_jobs.ONE_DAY * visitor_jobs.ONE_DAY, [0, 0, 0, 0])
                day[0] += 1
            if reached < 3 and url == urls[reached]:
                reached += 1
                day[reached] += 1
            before = t
    found = visitor_jobs.session_funnel(spark.createDataFrame(data, "ingest_seq long, user_name string, url string, ts_ms long"))
    assert sorted(rows(found)) == sorted((day, *counts) for day, counts in days.items())
    assert sum(counts[3] for counts in days.values()) > 5


def test_cleaned_views_are_stable(spark, sf001, tmp_path):
    once = visitor_jobs.cleaned_page_views(spark, sf001)
    once.write.parquet(f"{tmp_path}/page_views.parquet")
    assert multiset(visitor_jobs.cleaned_page_views(spark, str(tmp_path)).toPandas()) == multiset(once.toPandas())


def test_history_holds_the_version_that_visits_get(spark, sf001):
    history = enrich_jobs.profile_history(spark, sf001).withColumnsRenamed({"user_sex": "sex", "user_age": "age"})
    visits = enrich_jobs.visits_as_of(spark, sf001)
    times = spark.read.parquet(f"{sf001}/visits.parquet").select("visit_id", "ts_ms")
    at = (F.col("valid_from") <= F.col("ts_ms")) & F.coalesce(F.col("ts_ms") < F.col("valid_to"), F.lit(True))
    both = visits.join(times, "visit_id").join(history, "user_id").where(at)
    same = F.col("sex").eqNullSafe(F.col("user_sex")) & F.col("age").eqNullSafe(F.col("user_age"))
    assert both.count() > 1000 and both.where(~same).isEmpty()


def test_applying_the_changes_gives_the_last_snapshot(spark, sf001):
    polls = spark.read.parquet(f"{sf001}/user_polls.parquet").toPandas()
    times = sorted(polls.polled_at.unique())
    snapshot = lambda t: {r.user_id: (r.user_name, r.user_sex, 0 if math.isnan(r.user_age) else int(r.user_age))
                          for r in polls[polls.polled_at == t].itertuples()}
    table = snapshot(times[0])
    for r in enrich_jobs.user_table_changes(spark, sf001).orderBy("polled_at").collect():
        assert (r.change == "added") == (r.user_id not in table)
        table[r.user_id] = (r.user_name, r.user_sex, r.user_age)
        if r.change == "deleted":
            del table[r.user_id]
    assert table == snapshot(times[-1])


def file_words(files):
    found = {}
    for content in files:
        lines = bytes(content).decode("utf-8", "replace").split("\n")
        for line in lines[:-1] if lines[-1] == "" else lines:
            words = line.removesuffix("\r").split(" ")
            if len(words) > 1:
                while words and words[-1] == "":
                    words.pop()
            for word in words:
                found[word] = found.get(word, 0) + 1
    return found


def test_words_of_whole_files(spark, sf001, tmp_path):
    """The landed files, and made-up ones with damaged text."""
    files = [r[0] for r in spark.read.parquet(f"{sf001}/landed_files.parquet").select("content").collect()]
    assert dict(rows(word_jobs.landed_file_words(spark, sf001))) == file_words(files)
    odd = [b"", b"\n", b"a\r\r\n\r\n  \n", b"a b  \r\n c", b"\xe4\xb8", b"x\xff\xfe \xf0\x9f\x98 y\xc0\xaf", b"end\r", "  é".encode()]
    spark.createDataFrame([(c,) for c in odd], "content binary").write.parquet(f"{tmp_path}/landed_files.parquet")
    assert dict(rows(word_jobs.landed_file_words(spark, str(tmp_path)))) == file_words(odd)


def test_keywords(spark, duck, sf001):
    """Scores differ from those in SQL by rounding only."""
    by_name = lambda found: {(r[0], r[1]): r[2:] for r in found}
    found = by_name(rows(word_jobs.file_keywords(spark, sf001)))
    expected = by_name(duck.sql(word_jobs.FILE_KEYWORDS_SQL).fetchall())
    assert found.keys() == expected.keys()
    assert all(found[k][0] == n and math.isclose(found[k][1], score, abs_tol=1e-9) for k, (n, score) in expected.items())
