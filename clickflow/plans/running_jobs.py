"""Per-record running aggregates over page views and keyed pairs, and their totals.

A keyed stream that answers every record emits, per row, its key's aggregate so
far in arrival order. On tables these jobs order by the arrival column
(``ingest_seq`` or ``pair_id``) and use ``scan.running``, which splits hot keys
over ranges of that column; rows sharing an ``ingest_seq`` are identical replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import scan
from clickflow.sources.tables import read_table


def user_click_counts(spark: SparkSession, base: str,
                      bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """For every page view, the user's clicks so far and that user's first event."""
    views = read_table(spark, base, "page_views", "ingest_seq", "user_name", "url", "ts_ms")
    out = scan.running(views, ["user_name"], ["ingest_seq"],
                       [scan.count("n"), scan.first("url", "first_url"),
                        scan.first("ts_ms", "first_ts_ms")], bucket_rows=bucket_rows)
    return out.select("ingest_seq", "user_name", "n", "first_url", "first_ts_ms")


USER_CLICK_COUNTS_SQL = """
SELECT ingest_seq, user_name,
       count(*) OVER w AS n,
       first(url) OVER w AS first_url,
       first(ts_ms) OVER w AS first_ts_ms
FROM page_views
WINDOW w AS (PARTITION BY user_name ORDER BY ingest_seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def url_view_counts(spark: SparkSession, base: str,
                    bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """For every page view, the views of its URL so far (state that never expires)."""
    views = read_table(spark, base, "page_views", "ingest_seq", "url")
    out = scan.running(views, ["url"], ["ingest_seq"], [scan.count("n")],
                       bucket_rows=bucket_rows)
    return out.select("ingest_seq", "url", "n")


URL_VIEW_COUNTS_SQL = """
SELECT ingest_seq, url,
       count(*) OVER (PARTITION BY url ORDER BY ingest_seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM page_views
"""


def top_user_count_so_far(spark: SparkSession, base: str,
                          bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """For every page view, the highest per-user count so far over all users.

    ``first_user`` is the user of the first row, the answer a fold that always
    keeps its left name gives; ``leader`` is the user that reached ``max_count``
    first, the earliest row whose own count equals it. Replays tie on
    ``ingest_seq``; ordering them by their own count keeps both scans in step.
    """
    views = read_table(spark, base, "page_views", "ingest_seq", "user_name")
    stats = scan.order_stats(views, "ingest_seq")
    keyed = scan.plan_buckets(views, "ingest_seq", bucket_rows, 1, stats)
    overall = scan.plan_buckets(views, "ingest_seq", min(bucket_rows, scan.GLOBAL_BUCKET_ROWS),
                                spark.sparkContext.defaultParallelism, stats)
    counted = scan.running(views, ["user_name"], ["ingest_seq"], [scan.count("user_count")],
                           buckets=keyed)
    out = scan.running(counted, [], ["ingest_seq", "user_count"],
                       [scan.maximum("user_count", "max_count"),
                        scan.first("user_name", "first_user"),
                        scan.max_by("user_count", ["user_name"], "leader")],
                       buckets=overall)
    return out.select("ingest_seq", "user_name", "user_count", "max_count", "first_user",
                      F.col("leader_user_name").alias("leader"))


TOP_USER_COUNT_SO_FAR_SQL = """
WITH c AS (
  SELECT ingest_seq, user_name,
         count(*) OVER (PARTITION BY user_name ORDER BY ingest_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS user_count
  FROM page_views
)
SELECT ingest_seq, user_name, user_count,
       max(user_count) OVER w AS max_count,
       first(user_name) OVER w AS first_user,
       arg_min_null(user_name, (-user_count, ingest_seq)) OVER w AS leader
FROM c
WINDOW w AS (ORDER BY ingest_seq, user_count ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def user_click_totals(spark: SparkSession, base: str) -> DataFrame:
    """Current clicks per user: the last value of the running per-user count."""
    views = read_table(spark, base, "page_views", "user_name")
    return views.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))


USER_CLICK_TOTALS_SQL = "SELECT user_name, count(*) AS n FROM page_views GROUP BY ALL"


def url_view_totals(spark: SparkSession, base: str) -> DataFrame:
    """Current views per URL: the last value of the running per-URL count."""
    views = read_table(spark, base, "page_views", "url")
    return views.groupBy("url").agg(F.count(F.lit(1)).alias("n"))


URL_VIEW_TOTALS_SQL = "SELECT url, count(*) AS n FROM page_views GROUP BY ALL"


# ---------------------------------------------------------------- keyed pairs

def _pairs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "key_values", "pair_id", "pair_key", "pair_value", "tag")


def pair_running_sum(spark: SparkSession, base: str,
                     bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running sum of the value per key, as a 64-bit integer, with the key's first tag."""
    out = scan.running(_pairs(spark, base), ["pair_key"], ["pair_id"],
                       [scan.total("pair_value", "running_sum"), scan.first("tag", "first_tag")],
                       bucket_rows=bucket_rows)
    return out.select("pair_id", "pair_key", "running_sum", "first_tag")


def pair_running_max(spark: SparkSession, base: str,
                     bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running maximum of the value per key; the tag stays that of the key's first pair."""
    out = scan.running(_pairs(spark, base), ["pair_key"], ["pair_id"],
                       [scan.maximum("pair_value", "running_max"), scan.first("tag", "first_tag")],
                       bucket_rows=bucket_rows)
    return out.select("pair_id", "pair_key", "running_max", "first_tag")


def pair_running_min(spark: SparkSession, base: str,
                     bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running minimum of the value per key; the tag stays that of the key's first pair."""
    out = scan.running(_pairs(spark, base), ["pair_key"], ["pair_id"],
                       [scan.minimum("pair_value", "running_min"), scan.first("tag", "first_tag")],
                       bucket_rows=bucket_rows)
    return out.select("pair_id", "pair_key", "running_min", "first_tag")


def pair_running_min_by(spark: SparkSession, base: str,
                        bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """For every pair, the whole pair with the smallest value of its key so far."""
    fields = ["pair_id", "pair_value", "tag"]
    out = scan.running(_pairs(spark, base), ["pair_key"], ["pair_id"],
                       [scan.min_by("pair_value", fields, "m")], bucket_rows=bucket_rows)
    return out.select("pair_id", "pair_key", F.col("m_pair_id").alias("min_pair_id"),
                      F.col("m_pair_value").alias("min_value"), F.col("m_tag").alias("min_tag"))


def pair_running_max_by(spark: SparkSession, base: str,
                        bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """For every pair, the whole pair with the largest value of its key so far."""
    fields = ["pair_id", "pair_value", "tag"]
    out = scan.running(_pairs(spark, base), ["pair_key"], ["pair_id"],
                       [scan.max_by("pair_value", fields, "m")], bucket_rows=bucket_rows)
    return out.select("pair_id", "pair_key", F.col("m_pair_id").alias("max_pair_id"),
                      F.col("m_pair_value").alias("max_value"), F.col("m_tag").alias("max_tag"))


_PAIR_WINDOW = """
WINDOW w AS (PARTITION BY pair_key ORDER BY pair_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PAIR_RUNNING_SUM_SQL = """
SELECT pair_id, pair_key, CAST(sum(pair_value) OVER w AS BIGINT) AS running_sum,
       first(tag) OVER w AS first_tag
FROM key_values""" + _PAIR_WINDOW

PAIR_RUNNING_MAX_SQL = """
SELECT pair_id, pair_key, max(pair_value) OVER w AS running_max, first(tag) OVER w AS first_tag
FROM key_values""" + _PAIR_WINDOW

PAIR_RUNNING_MIN_SQL = """
SELECT pair_id, pair_key, min(pair_value) OVER w AS running_min, first(tag) OVER w AS first_tag
FROM key_values""" + _PAIR_WINDOW

PAIR_RUNNING_MIN_BY_SQL = """
SELECT pair_id, pair_key, b.pair_id AS min_pair_id, b.pair_value AS min_value, b.tag AS min_tag
FROM (SELECT pair_id, pair_key,
             arg_min({'pair_id': pair_id, 'pair_value': pair_value, 'tag': tag},
                     (pair_value, pair_id)) FILTER (WHERE pair_value IS NOT NULL) OVER w AS b
      FROM key_values""" + _PAIR_WINDOW + ")"

PAIR_RUNNING_MAX_BY_SQL = """
SELECT pair_id, pair_key, b.pair_id AS max_pair_id, b.pair_value AS max_value, b.tag AS max_tag
FROM (SELECT pair_id, pair_key,
             arg_min({'pair_id': pair_id, 'pair_value': pair_value, 'tag': tag},
                     (-CAST(pair_value AS BIGINT), pair_id))
               FILTER (WHERE pair_value IS NOT NULL) OVER w AS b
      FROM key_values""" + _PAIR_WINDOW + ")"
