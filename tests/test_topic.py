"""Topic payloads: decoding, parsing, quarantine, and the write/read round trip."""

import pytest
from pyspark.sql import functions as F

from clickflow.plans import topic_jobs
from conftest import multiset


def _msgs(spark, values):
    data = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "topic_partition int, msg_offset long, msg_value binary")


def test_decoding_replaces_each_maximal_ill_formed_subpart(spark):
    # Made-up byte strings, some deliberately corrupted.
    values = [b"ok", b"ab\xe4\xb8", b"\xf0\x80\x80x\xed\xa0\x80y", b"\xc3\xa9\n", b"\xff\xfe",
              b"\xe5\xae\x81\xe6\x9e\x97", None]
    got = [r.v for r in _msgs(spark, values).select(
        topic_jobs.decode_utf8("msg_value").alias("v")).orderBy("msg_offset").collect()]
    want = [None if v is None else v.decode("utf-8", "replace") for v in values]
    assert got == want


def test_parse_and_quarantine(spark):
    # Made-up payloads: well formed, tricky separators, and broken ones.
    values = [
        b"Event{user=Mary, url=./home, timestamp=1970-01-01 00:00:01.0}",
        b"Event{user=a, url=b, url=c, timestamp=x, timestamp=2025-03-10 00:00:02.05}\n",
        b"Event{user=null, url=null, timestamp=2025-03-10 00:00:02.123}",
        b"Event{user=Bob, url=./cart, timestamp=2025-03-10 00:00:02.1234}",
        b"Event{user=Bob, url=./cart, timestamp=2025-03-10 00:00:02}",
        b"Event{user=Bob, url=./cart, timestamp=2025-03-10 00:00:02.1}\n\n",
        b"Event{user=\xb0\xa1, url=./cart, timestamp=2025-03-10 00:00:02.1}",
        b"Event{user=Bob, url=./cart, timest",
        None,
    ]
    good, bad = topic_jobs.split_parsed(_msgs(spark, values))
    got = sorted((r.msg_offset, r.user_name, r.url, r.ts_ms) for r in good.collect())
    assert got == [(0, "Mary", "./home", 1000),
                   (1, "a", "b, url=c, timestamp=x", 1741564802050),
                   (2, None, None, 1741564802123)]
    reasons = {r.msg_offset: r.reason for r in bad.collect()}
    assert set(reasons) == {3, 4, 5, 6, 7, 8}
    assert reasons[6] == "not utf-8" and reasons[8] == "null value"


def test_events_round_trip_through_topic_records(spark, sf001):
    views = spark.read.parquet(f"{sf001}/page_views.parquet").select("user_name", "url", "ts_ms")
    plain = F.coalesce(~F.col("user_name").contains(", url=") & (F.col("user_name") != "null"),
                       F.lit(True))
    views = views.where(F.col("ts_ms").isNotNull() & plain)
    records = topic_jobs.topic_records(views)
    assert records.where(F.col("msg_key").isNotNull()).count() == 0
    framed = records.select(F.lit(0).alias("topic_partition"),
                            F.monotonically_increasing_id().alias("msg_offset"), "msg_value")
    back = topic_jobs.split_parsed(framed)[0].select("user_name", "url", "ts_ms")
    assert multiset(back.toPandas()) == multiset(views.toPandas())


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_topic_values_and_parse_counts(spark, sf001, scale):
    vals = topic_jobs.topic_values(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    assert vals.count() == raw.count()
    good = topic_jobs.topic_clicks(spark, sf001).count()
    bad = topic_jobs.topic_quarantine(spark, sf001).count()
    assert good + bad == raw.count()


def _parse(value: bytes | None):
    """Parser in plain Python for one payload, or None when it does not parse."""
    import datetime
    import re
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.endswith("\n"):
        text = text[:-1]
    if not (text.startswith("Event{user=") and text.endswith("}")):
        return None
    body = text[len("Event{user="):-1]
    cut = body.rfind(", timestamp=")
    if cut < 0:
        return None
    head, stamp = body[:cut], body[cut + len(", timestamp="):]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}", stamp):
        return None
    sep = head.find(", url=")
    if sep < 0:
        return None
    user, url = head[:sep], head[sep + len(", url="):]
    try:
        t = datetime.datetime.strptime(stamp[:19], "%Y-%m-%d %H:%M:%S").replace(
            tzinfo=datetime.timezone.utc)
    except ValueError:
        return None
    ms = int(t.timestamp()) * 1000 + int(stamp[20:].ljust(3, "0"))
    return (None if user == "null" else user, None if url == "null" else url, ms)


def test_parse_and_decode_match_plain_python_on_every_message(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/topic_messages.parquet").select(
        "topic_partition", "msg_offset", "msg_value").collect()
    want_parsed = {}
    want_values = {}
    for r in raw:
        v = None if r.msg_value is None else bytes(r.msg_value)
        want_values[(r.topic_partition, r.msg_offset)] = None if v is None else v.decode(
            "utf-8", "replace")
        p = _parse(v)
        if p is not None:
            want_parsed[(r.topic_partition, r.msg_offset)] = p
    got_values = {(r.topic_partition, r.msg_offset): r.value
                  for r in topic_jobs.topic_values(spark, sf001).collect()}
    assert got_values == want_values
    got = {(r.topic_partition, r.msg_offset): (r.user_name, r.url, r.ts_ms)
           for r in topic_jobs.topic_clicks(spark, sf001).collect()}
    assert got == want_parsed


def test_parsing_does_not_depend_on_the_session_time_zone(spark):
    values = [b"Event{user=a, url=b, timestamp=2025-03-10 00:00:02.05}",
              b"Event{user=a, url=b, timestamp=2025-02-30 00:00:02.05}"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        good, bad = topic_jobs.split_parsed(_msgs(spark, values))
        assert [r.ts_ms for r in good.collect()] == [1741564802050]
        assert [r.msg_offset for r in bad.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_topic_hourly_top_urls_match_a_python_count(spark, sf001):
    import collections
    raw = spark.read.parquet(f"{sf001}/topic_messages.parquet").select("msg_value").collect()
    counts = collections.Counter()
    for r in raw:
        p = _parse(None if r.msg_value is None else bytes(r.msg_value))
        if p is None:
            continue
        ts = p[2]
        last = ts - ts % 1_800_000
        for start in (last, last - 1_800_000):
            counts[(start, p[1])] += 1
    per_window = collections.defaultdict(list)
    for (start, url), n in counts.items():
        per_window[start].append((url, n))
    want = set()
    for start, items in per_window.items():
        items.sort(key=lambda x: (-x[1], x[0] is None, (x[0] or "").encode("utf-8")))
        for rank, (url, n) in enumerate(items[:2], start=1):
            want.add((start, start + 3_600_000, rank, url, n))
    got = {tuple(r) for r in topic_jobs.topic_hourly_top_urls(spark, sf001).collect()}
    assert got == want
