"""Jobs over the message topic ``clicks``: decoding, parsing and windowed top URLs.

The topic's records arrive as ``topic_partition, msg_offset, msg_key, msg_value``
whether they come from the Kafka source (``sources.kafka``) or a landed copy.
Decoding and parsing are built-in expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.text import event_text
from clickflow.operators import windows as win
from clickflow.sources.tables import read_table

TOPIC = "clicks"
ONE_HOUR, HALF_HOUR = 3_600_000, 1_800_000

# User, URL and time of a click record; one trailing line feed is allowed.
_CLICK = (r"(?s)^Event\{user=(.*?), url=(.*), timestamp="
          r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3})\}\n?\z")


def decode_utf8(value: str | Column) -> Column:
    """Bytes as UTF-8 text, each maximal ill-formed subpart replaced by one U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def topic_values(spark: SparkSession, base: str) -> DataFrame:
    """Message values of the topic as strings, without parsing."""
    msgs = read_table(spark, base, "topic_messages", "topic_partition", "msg_offset", "msg_value")
    return msgs.select("topic_partition", "msg_offset", decode_utf8("msg_value").alias("value"))


def parse_clicks(msgs: DataFrame) -> DataFrame:
    """Parse ``Event{user=U, url=L, timestamp=T}`` payloads into typed clicks.

    A record parses when its bytes are valid UTF-8 and, after one trailing line
    feed is removed, the text has that shape with ``T`` as
    ``yyyy-MM-dd HH:mm:ss.`` plus 1 to 3 digits. ``U`` runs to the first
    ``, url=``, ``L`` to the last ``, timestamp=``; the literal ``null`` reads as
    null. Adds ``user_name, url, ts_ms`` (UTC milliseconds) and ``parsed``.
    """
    raw = F.col("msg_value").cast("string")
    user, url, stamp = (F.regexp_extract(raw, _CLICK, i) for i in (1, 2, 3))
    # Read as UTC whatever the session time zone; impossible dates give null.
    seconds = F.unix_timestamp(F.try_to_timestamp(
        F.concat(F.substring("__stamp", 1, 19), F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss VV")))
    fraction = F.rpad(F.substring_index("__stamp", ".", -1), 3, "0").cast("bigint")
    return (msgs.withColumn("__stamp", F.when(F.is_valid_utf8(raw), stamp))
            .withColumn("ts_ms", F.when(F.col("__stamp") != "", seconds * 1000 + fraction))
            .withColumn("parsed", F.col("ts_ms").isNotNull())
            .withColumn("user_name", F.when(F.col("parsed"), F.nullif(user, F.lit("null"))))
            .withColumn("url", F.when(F.col("parsed"), F.nullif(url, F.lit("null"))))
            .drop("__stamp"))


# Parsing in SQL: the greedy head runs to the last ", timestamp=" that a valid
# stamp and the closing brace follow; the lazy user runs to the first ", url=".
_PARSED_SQL = r"""
WITH d AS (
  SELECT topic_partition, msg_offset, try(decode(msg_value)) AS t FROM topic_messages
), s AS (
  SELECT topic_partition, msg_offset,
         CASE WHEN ends_with(t, chr(10)) THEN t[1:length(t) - 1] ELSE t END AS t
  FROM d WHERE t IS NOT NULL
), h AS (
  SELECT topic_partition, msg_offset,
         regexp_extract(t, '(?s)^Event\{user=(.*), timestamp=([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3})\}$', 1) AS head,
         regexp_extract(t, '(?s)^Event\{user=(.*), timestamp=([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3})\}$', 2) AS stamp
  FROM s
  WHERE regexp_matches(t, '(?s)^Event\{user=(.*), timestamp=([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3})\}$')
), p AS (
  SELECT topic_partition, msg_offset,
         regexp_extract(head, '(?s)^(.*?), url=(.*)$', 1) AS u,
         regexp_extract(head, '(?s)^(.*?), url=(.*)$', 2) AS l,
         epoch_ms(try(strptime(stamp[1:19], '%Y-%m-%d %H:%M:%S')))
           + CAST(rpad(stamp[21:], 3, '0') AS BIGINT) AS ts_ms
  FROM h WHERE regexp_matches(head, '(?s), url=')
), parsed AS (
  SELECT topic_partition, msg_offset, CASE WHEN u = 'null' THEN NULL ELSE u END AS user_name,
         CASE WHEN l = 'null' THEN NULL ELSE l END AS url, ts_ms
  FROM p WHERE ts_ms IS NOT NULL
)
"""

TOPIC_CLICKS_SQL = _PARSED_SQL + "SELECT topic_partition, msg_offset, user_name, url, ts_ms FROM parsed"

TOPIC_HOURLY_TOP_URLS_SQL = _PARSED_SQL + """
, w AS (
  SELECT url, (ts_ms - (ts_ms % 1800000 + 1800000) % 1800000) - i * 1800000 AS window_start
  FROM parsed, range(0, 2) AS r(i)
), c AS (
  SELECT window_start, window_start + 3600000 AS window_end, url, count(*) AS view_count
  FROM w GROUP BY ALL
)
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start
            ORDER BY view_count DESC, url ASC NULLS LAST) AS INTEGER) AS rank,
       url, view_count
FROM c QUALIFY rank <= 2
"""


def split_parsed(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clicks, quarantine): parsed clicks, and the rest with partition, offset and raw bytes."""
    parsed = parse_clicks(msgs)
    good = parsed.where(F.col("parsed")).select("topic_partition", "msg_offset", "user_name",
                                                "url", "ts_ms")
    bad = parsed.where(~F.col("parsed")).select(
        "topic_partition", "msg_offset", "msg_value",
        F.when(F.col("msg_value").isNull(), F.lit("null value"))
        .when(~F.is_valid_utf8(F.col("msg_value").cast("string")), F.lit("not utf-8"))
        .otherwise(F.lit("not a click record")).alias("reason"))
    return good, bad


def topic_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Clicks parsed back from the topic's text payloads."""
    msgs = read_table(spark, base, "topic_messages", "topic_partition", "msg_offset", "msg_value")
    return split_parsed(msgs)[0]


def topic_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Topic records that do not parse, with partition, offset, raw bytes and a reason."""
    msgs = read_table(spark, base, "topic_messages", "topic_partition", "msg_offset", "msg_value")
    return split_parsed(msgs)[1]


def topic_hourly_top_urls(spark: SparkSession, base: str) -> DataFrame:
    """The two most viewed URLs per hour-long window sliding by 30 minutes, off the topic."""
    clicks = topic_clicks(spark, base)
    return win.window_top_n(clicks, "ts_ms", "url", ONE_HOUR, HALF_HOUR, 2)


def topic_records(events: DataFrame) -> DataFrame:
    """Events as keyless topic records: ``msg_key`` null, ``msg_value`` the UTF-8 text form."""
    value = F.encode(event_text("user_name", "url", "ts_ms"), "UTF-8")
    return events.select(F.lit(None).cast("binary").alias("msg_key"), value.alias("msg_value"))


def page_view_records(spark: SparkSession, base: str) -> DataFrame:
    """Every page view as the record published to the topic."""
    views = read_table(spark, base, "page_views", "user_name", "url", "ts_ms")
    return topic_records(views)


PAGE_VIEW_RECORDS_SQL = """
SELECT CAST(NULL AS BLOB) AS msg_key,
       encode('Event{user=' || coalesce(user_name, 'null') || ', url=' || coalesce(url, 'null')
       || ', timestamp=' || coalesce(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.')
       || CASE WHEN ts_ms % 1000 = 0 THEN '0'
               ELSE rtrim(lpad(CAST(ts_ms % 1000 AS VARCHAR), 3, '0'), '0') END, 'null')
       || '}') AS msg_value
FROM page_views
"""
