"""Small hand-built inputs with results worked out by hand."""

from pyspark.sql import functions as F

from clickflow.functions.text import event_text, ms_text, tokens, url_count_text
from clickflow.operators import enrich, scan
from clickflow.operators import windows as win
from clickflow.plans import page_windows
from clickflow.plans.event_jobs import expand_by_user
from clickflow.plans.page_windows import render_top_report
from clickflow.plans.word_jobs import count_words, tokenize
from conftest import rows

WORDS = ["red kite", "red barn", "old red", "red", "barn owl red"]


def test_tokens_follow_single_space_split(spark):
    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "a b  ": ["a", "b"], "": [""],
             " ": [], "a\tb": ["a\tb"], "   ": [], "x\r": ["x\r"], "a\t ": ["a\t"],
             "café  ß": ["café", "", "ß"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: list(r.t) for r in df.select("line", tokens("line").alias("t")).collect()}
    assert got == cases


def test_word_count_of_five_lines(spark):
    lines = spark.createDataFrame([(i, w) for i, w in enumerate(WORDS)], "line_id long, line string")
    counts = dict(rows(count_words(tokenize(lines))))
    assert counts == {"red": 5, "kite": 1, "barn": 2, "old": 1, "owl": 1}


def test_running_word_count_of_five_lines(spark):
    lines = spark.createDataFrame([(i, w) for i, w in enumerate(WORDS)], "line_id long, line string")
    toks = tokenize(lines)
    out = scan.running(toks, ["word"], ["line_id", "pos"], [scan.count("n")])
    got = sorted((r.word, r.n) for r in out.collect())
    assert [n for w, n in got if w == "red"] == [1, 2, 3, 4, 5]
    assert len(got) == 10


def _pairs(spark, data):
    return spark.createDataFrame(data, "seq long, key string, value int, tag string")


def test_running_sum_min_max_of_keyed_pairs(spark):
    df = _pairs(spark, [(1, "a", 1, "w"), (2, "a", 3, "x"), (3, "b", 3, "y"), (4, "b", 4, "z")])
    out = scan.running(df, ["key"], ["seq"], [scan.total("value", "s"), scan.maximum("value", "mx"),
                                              scan.minimum("value", "mn")])
    got = sorted((r.seq, r.s, r.mx, r.mn) for r in out.collect())
    assert got == [(1, 1, 1, 1), (2, 4, 3, 1), (3, 3, 3, 3), (4, 7, 4, 3)]


def test_min_by_and_max_by_keep_whole_rows(spark):
    data = [(1, "k", 3, "p"), (2, "k", 1, "q"), (3, "k", 1, "r"), (4, "k", 5, "s"), (5, "k", 5, "t")]
    df = _pairs(spark, data)
    out = scan.running(df, ["key"], ["seq"], [
        scan.minimum("value", "mn"), scan.maximum("value", "mx"), scan.first("tag", "first_tag"),
        scan.min_by("value", ["value", "tag"], "lo"), scan.max_by("value", ["value", "tag"], "hi")])
    got = sorted((r.seq, r.mn, r.first_tag, r.lo_value, r.lo_tag, r.mx, r.hi_value, r.hi_tag)
                 for r in out.collect())
    assert got == [
        (1, 3, "p", 3, "p", 3, 3, "p"),
        (2, 1, "p", 1, "q", 3, 3, "p"),
        (3, 1, "p", 1, "q", 3, 3, "p"),
        (4, 1, "p", 1, "q", 5, 5, "s"),
        (5, 1, "p", 1, "q", 5, 5, "s"),
    ]


def test_null_values_and_null_keys(spark):
    data = [(1, None, None, "a"), (2, None, 4, "b"), (3, "k", None, "c"), (4, "k", -2147483648, "d"),
            (5, "k", 2147483647, "e"), (6, None, 4, "f")]
    df = _pairs(spark, data)
    out = scan.running(df, ["key"], ["seq"], [
        scan.total("value", "s"), scan.max_by("value", ["tag"], "hi"), scan.count("n")])
    got = sorted((r.seq, r.s, r.hi_tag, r.n) for r in out.collect())
    assert got == [(1, None, None, 1), (2, 4, "b", 2), (3, None, None, 1), (4, -2147483648, "d", 2),
                   (5, -1, "e", 3), (6, 8, "b", 3)]


NINE = [(1, "Mary", "./home", 1000), (2, "Bob", "./cart", 2000), (3, "Alice", "./prod?id=100", 3000),
        (4, "Alice", "./prod?id=200", 3500), (5, "Bob", "./prod?id=2", 2500),
        (6, "Alice", "./prod?id=300", 3600), (7, "Bob", "./home", 3000),
        (8, "Bob", "./prod?id=1", 2300), (9, "Bob", "./prod?id=3", 3300)]


def _nine(spark):
    return spark.createDataFrame(NINE, "seq long, user string, url string, ts_ms long")


def test_nine_clicks_per_user_and_global(spark):
    clicks = _nine(spark)
    per_user = scan.running(clicks, ["user"], ["seq"], [scan.count("n"), scan.first("url", "first_url")])
    overall = scan.running(per_user, [], ["seq", "n"], [
        scan.maximum("n", "max_count"), scan.first("user", "first_user"),
        scan.max_by("n", ["user"], "leader")], min_buckets=3)
    got = sorted((r.seq, r.n, r.first_url, r.max_count, r.first_user, r.leader_user)
                 for r in overall.collect())
    assert [g[1] for g in got] == [1, 1, 1, 2, 2, 3, 3, 4, 5]
    assert [g[3] for g in got] == [1, 1, 1, 2, 2, 3, 3, 4, 5]
    assert {g[4] for g in got} == {"Mary"}
    assert [g[5] for g in got] == ["Mary", "Mary", "Mary", "Alice", "Alice", "Alice", "Alice",
                                   "Bob", "Bob"]
    firsts = {(r.user, r.first_url) for r in per_user.collect()}
    assert firsts == {("Mary", "./home"), ("Bob", "./cart"), ("Alice", "./prod?id=100")}


def test_nine_clicks_per_url(spark):
    out = scan.running(_nine(spark), ["url"], ["seq"], [scan.count("n")])
    assert sorted((r.seq, r.n) for r in out.collect()) == [
        (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (7, 2), (8, 1), (9, 1)]


def test_sliding_windows_and_top_two(spark):
    clicks = _nine(spark)
    counts = win.window_counts(clicks, "ts_ms", "url", 10_000, 5_000)
    assert counts.count() == 16
    assert {r.window_start for r in counts.collect()} == {-5000, 0}
    top = win.window_top_n(clicks, "ts_ms", "url", 10_000, 5_000, 2)
    got = sorted((r.window_start, r.rank, r.url, r.view_count) for r in top.collect())
    assert got == [(-5000, 1, "./home", 2), (-5000, 2, "./cart", 1),
                   (0, 1, "./home", 2), (0, 2, "./cart", 1)]


def test_top_n_with_fewer_items_and_null_item(spark):
    df = spark.createDataFrame([(1, None, 1000), (2, None, 1200), (3, "b", 1300)],
                               "seq long, url string, ts_ms long")
    top = win.window_top_n(df, "ts_ms", "url", 10_000, 10_000, 3)
    assert sorted((r.rank, r.url, r.view_count) for r in top.collect()) == [(1, None, 2), (2, "b", 1)]
    ties = spark.createDataFrame([(1, None, 1), (2, "b", 2)], "seq long, url string, ts_ms long")
    got = sorted((r.rank, r.url) for r in win.window_top_n(ties, "ts_ms", "url", 10, 10, 2).collect())
    assert got == [(1, "b"), (2, None)]


def test_time_text(spark):
    df = spark.createDataFrame([(1000,), (3500,), (1234,), (5000,), (1741564802050,), (None,), (-1,)],
                               "ms long")
    got = [r.t for r in df.select(ms_text("ms").alias("t")).collect()]
    assert got == ["1970-01-01 00:00:01.0", "1970-01-01 00:00:03.5", "1970-01-01 00:00:01.234",
                   "1970-01-01 00:00:05.0", "2025-03-10 00:00:02.05", None,
                   "1969-12-31 23:59:59.999"]


def test_event_and_url_count_text(spark):
    df = spark.createDataFrame([("Mary", "./home", 1000), (None, None, None)],
                               "user string, url string, ts long")
    got = [r.t for r in df.select(event_text("user", "url", "ts").alias("t")).collect()]
    assert got == ["Event{user=Mary, url=./home, timestamp=1970-01-01 00:00:01.0}",
                   "Event{user=null, url=null, timestamp=null}"]
    c = spark.createDataFrame([("./home", 2, 0, 10000)], "url string, n long, s long, e long")
    line = c.select(url_count_text("url", "n", "s", "e").alias("l")).first().l
    assert line == ("UrlViewCount{url='./home', count=2, windowStart=1970-01-01 00:00:00.0, "
                    "windowEnd=1970-01-01 00:00:10.0}")


def test_top_report_layout(spark):
    top = spark.createDataFrame([(5000, 2, "./cart", 1), (5000, 1, "./home", 2)],
                                "window_end long, rank int, url string, view_count long")
    report = render_top_report(top).first().report
    assert report == ("======================================\n"
                      "窗口结束时间：1970-01-01 00:00:05.0\n"
                      "No.1 url:./home 浏览量:2\n"
                      "No.2 url:./cart 浏览量:1\n"
                      "======================================\n")


def test_user_rules(spark):
    df = spark.createDataFrame([(1, "tom", "./cart"), (2, "jack", "./mart"), (3, "ann", "./x"),
                                (4, None, "./y"), (5, "jack", None)],
                               "ingest_seq long, user_name string, url string")
    got = sorted(rows(expand_by_user(df, "tom", "jack")), key=lambda r: (r[0], r[1]))
    assert got == [(1, 0, "tom"), (2, 0, "jack"), (2, 1, "./mart"), (5, 0, "jack"), (5, 1, None)]


DIM = [("userID_1", "男", 26, 1, 1), ("userID_2", "女", 30, 2, 2)]
FACTS = [("userID_1", "userName_1"), ("userID_2", "userName_2"), ("userID_3", "userName_3")]


def test_broadcast_lookup_with_defaults(spark):
    dim = spark.createDataFrame(DIM, "user_id string, sex string, age int, t long, c long")
    facts = spark.createDataFrame(FACTS, "user_id string, user_name string")
    latest = enrich.latest_per_key(dim, "user_id", ["c"], ["sex", "age"])
    out = enrich.lookup_latest(facts, latest, "user_id", ["sex", "age"], {"sex": "", "age": 0},
                               row_bound=2)
    assert sorted(rows(out)) == [("userID_1", "userName_1", "男", 26),
                                 ("userID_2", "userName_2", "女", 30),
                                 ("userID_3", "userName_3", "", 0)]


def _versions(spark):
    dim = spark.createDataFrame([("k", "m", 26, 20_000, 1), ("k", "m", 27, 40_000, 2)],
                                "user_id string, sex string, age int, t long, c long")
    facts = spark.createDataFrame([(i, "k", s * 1000) for i, s in enumerate([10, 17, 18, 38, 50])],
                                  "visit_id long, user_id string, ts long")
    return facts, dim


def test_latest_as_of_and_deferred_versions(spark):
    facts, dim = _versions(spark)
    found = enrich.as_of_lookup(facts, dim, "user_id", "ts", "t", "c", ["age"], grace_ms=5000)
    got = sorted((r.ts, r.now.age if r.now else 0, (r.later.age if r.later else 0) if r.now is None
                  else (r.now.age)) for r in found.collect())
    assert [(t, a) for t, a, _ in got] == [(10000, 0), (17000, 0), (18000, 0), (38000, 26),
                                           (50000, 27)]
    assert [d for _, _, d in got] == [0, 26, 26, 26, 27]


def test_as_of_lookahead_crosses_bucket_edges(spark):
    """Retries near the end of a time bucket must see versions in the next one."""
    dims, facts = [], []
    for user in ["hot", "cold", None]:
        for t in range(0, 200_000, 3_700):
            dims.append((user, t // 1000, t, t))
        for t in range(500, 200_000, 1_300):
            facts.append((len(facts), user, t))
    dim = spark.createDataFrame(dims, "user_id string, age int, t long, c long")
    fact = spark.createDataFrame(facts, "visit_id long, user_id string, ts long")
    split = enrich.as_of_lookup(fact, dim, "user_id", "ts", "t", "c", ["age"], grace_ms=5000,
                                bucket_rows=20)
    whole = enrich.as_of_lookup(fact, dim, "user_id", "ts", "t", "c", ["age"], grace_ms=5000,
                                bucket_rows=10**9)

    def brute(user, ts, grace):
        ok = [(t, c, a) for (u, a, t, c) in dims if u is not None and u == user and t <= ts + grace]
        return max(ok)[2] if ok else None

    expected = sorted((v, brute(u, ts, 0), brute(u, ts, 5000)) for v, u, ts in facts)
    for df in (split, whole):
        got = sorted((r.visit_id, r.now.age if r.now else None, r.later.age if r.later else None)
                     for r in df.collect())
        assert got == expected


def test_split_equals_single_bucket_on_tie_heavy_data(spark):
    data = [(i, ["hot", "hot", "Hot", None, "x"][i % 5], (i * 37) % 7 - 3 if i % 11 else None,
             f"t{i}") for i in range(1, 400)]
    df = _pairs(spark, data)
    aggs = [scan.count("n"), scan.total("value", "s"), scan.minimum("value", "mn"),
            scan.first("tag", "f"), scan.min_by("value", ["seq"], "lo"),
            scan.max_by("value", ["seq"], "hi")]
    one = sorted(rows(scan.running(df, ["key"], ["seq"], aggs, bucket_rows=10**9)))
    many = sorted(rows(scan.running(df, ["key"], ["seq"], aggs, bucket_rows=17)))
    assert one == many


def test_more_ranges_are_dealt_to_more_tasks(spark):
    df = spark.range(400).selectExpr("id AS seq", "id % 7 AS ts", "id % 3 AS k")
    for out in (scan.prefix_max_before(df, "seq", "ts", "m", bucket_rows=10),
                scan.running(df, ["k"], ["seq"], [scan.count("n")], bucket_rows=10)):
        assert out.rdd.getNumPartitions() >= 40 and out.count() == 400


def test_short_windows_of_a_large_table_are_dealt_to_more_tasks(spark, sf001, monkeypatch):
    few = page_windows.sliding_url_counts(spark, sf001)
    monkeypatch.setattr(win, "ROWS_PER_TASK", 2000)
    many = page_windows.sliding_url_counts(spark, sf001)
    assert many.rdd.getNumPartitions() >= 20
    assert many.exceptAll(few).count() == 0 and many.count() == few.count()


def test_prefix_max_before_excludes_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (2, 9), (3, None), (4, 1), (5, 2)],
                               "seq long, ts long")
    for buckets in (1, 3):
        out = scan.prefix_max_before(df, "seq", "ts", "m", min_buckets=buckets)
        assert sorted((r.seq, r.ts, r.m) for r in out.collect()) == sorted(
            [(1, 5, None), (2, 3, 5), (2, 9, 5), (3, None, 9), (4, 1, 9), (5, 2, 9)],
            key=lambda x: (x[0], x[1] if x[1] is not None else -1))


def test_literal_and_null_safe_window_assignment(spark):
    df = spark.createDataFrame([(1, None), (2, 0), (3, -1), (4, 4999), (5, 5000)],
                               "seq long, ts long")
    pairs = win.assign_windows(df, "ts", 10_000, 5_000)
    got = sorted((r.seq, r.window_start) for r in pairs.collect())
    assert got == [(2, -5000), (2, 0), (3, -10000), (3, -5000), (4, -5000), (4, 0),
                   (5, 0), (5, 5000)]
    assert pairs.where(F.col("window_end") - F.col("window_start") != 10_000).count() == 0


def test_far_outlier_in_the_order_does_not_collapse_buckets(spark):
    data = [(i, ["hot", "cold"][i % 2], i % 7, f"t{i}") for i in range(1, 600)]
    data.append((10**15, "hot", 3, "far"))  # made up: an arrival id far beyond the rest
    df = _pairs(spark, data)
    buckets = scan.plan_buckets(df, "seq", bucket_rows=50)
    assert buckets.count >= 8
    aggs = [scan.count("n"), scan.total("value", "s"), scan.first("tag", "f")]
    one = sorted(rows(scan.running(df, ["key"], ["seq"], aggs, bucket_rows=10**9)))
    many = sorted(rows(scan.running(df, ["key"], ["seq"], aggs, buckets=buckets)))
    assert one == many
    ts = spark.createDataFrame([(i, i * 10) for i in range(1, 300)] + [(10**15, 1)],
                               "seq long, ts long")
    got = {r.seq: r.m for r in scan.prefix_max_before(ts, "seq", "ts", "m", min_buckets=6).collect()}
    assert got[1] is None and got[2] == 10 and got[299] == 2980 and got[10**15] == 2990


def test_no_range_holds_much_more_than_its_share(spark):
    near = spark.range(1_000_000).select(F.col("id").alias("seq"))
    far = near.union(spark.createDataFrame([(10**15,)], "seq long"))  # made up: a far outlier
    for df in (near, far):
        buckets = scan.plan_buckets(df, "seq", bucket_rows=1_000)
        held = df.groupBy(buckets.of(F.col("seq")).alias("b")).agg(
            F.count("*").alias("n"), F.min("seq").alias("low"))
        assert held.agg(F.max("n")).first()[0] <= 2_000
        assert held.where(F.col("low") < buckets.start(F.col("b"))).count() == 0
