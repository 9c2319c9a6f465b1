"""Per-row page-view jobs: text form, rule-based expansion, layout and literal tables."""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.text import event_text
from clickflow.operators import layout
from clickflow.sources.tables import read_table

log = logging.getLogger(__name__)

# The user whose rows yield their name, and the user whose rows yield name and URL.
NAME_ONLY_USER = "Mirelda"
NAME_AND_URL_USER = "Tovask"


def event_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every page view rendered as ``Event{user=U, url=L, timestamp=T}``."""
    views = read_table(spark, base, "page_views", "ingest_seq", "user_name", "url", "ts_ms")
    return views.select("ingest_seq", event_text("user_name", "url", "ts_ms").alias("text"))


EVENT_LINES_SQL = """
SELECT ingest_seq,
       'Event{user=' || coalesce(user_name, 'null') || ', url=' || coalesce(url, 'null')
       || ', timestamp=' || coalesce(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.')
       || CASE WHEN ts_ms % 1000 = 0 THEN '0'
               ELSE rtrim(lpad(CAST(ts_ms % 1000 AS VARCHAR), 3, '0'), '0') END, 'null')
       || '}' AS text
FROM page_views
"""


def expand_by_user(df: DataFrame, name_only: str, name_and_url: str) -> DataFrame:
    """Filter and expand: ``name_only`` yields ``[user]``, ``name_and_url`` yields
    ``[user, url]``, anyone else nothing; the first matching rule wins."""
    user = F.col("user_name")
    items = (F.when(user == F.lit(name_only), F.array(user))
             .when(user == F.lit(name_and_url), F.array(user, F.col("url"))))
    kept = df.where(user.isin(name_only, name_and_url))
    return kept.select("ingest_seq", F.posexplode(items).alias("pos", "item"))


def user_rule_items(spark: SparkSession, base: str) -> DataFrame:
    """Page views expanded by the user rules."""
    views = read_table(spark, base, "page_views", "ingest_seq", "user_name", "url")
    return expand_by_user(views, NAME_ONLY_USER, NAME_AND_URL_USER)


USER_RULE_ITEMS_SQL = f"""
SELECT ingest_seq, 0 AS pos, user_name AS item FROM page_views
WHERE user_name IN ('{NAME_ONLY_USER}', '{NAME_AND_URL_USER}')
UNION ALL
SELECT ingest_seq, 1 AS pos, url AS item FROM page_views WHERE user_name = '{NAME_AND_URL_USER}'
"""


def _announce_open(index: int) -> None:
    log.info("task for partition %d opened", index)


def _announce_close(index: int) -> None:
    log.info("task for partition %d closed", index)


def _event_time(batch: pd.DataFrame) -> pd.DataFrame:
    return batch[["ingest_seq", "ts_ms"]]


def event_time_with_lifecycle(spark: SparkSession, base: str, hook_log=None) -> DataFrame:
    """Each page view mapped to its event time, with setup and teardown per partition."""
    views = read_table(spark, base, "page_views", "ingest_seq", "ts_ms")
    return layout.map_with_lifecycle(views, _event_time, "ingest_seq bigint, ts_ms bigint",
                                     setup=_announce_open, teardown=_announce_close,
                                     log=hook_log)


EVENT_TIME_WITH_LIFECYCLE_SQL = "SELECT ingest_seq, ts_ms FROM page_views"


def even_odd_layout(spark: SparkSession, base: str) -> DataFrame:
    """Integers routed by their remainder modulo 2 over four partitions."""
    nums = read_table(spark, base, "int_feed", "num_id", "num")
    return layout.partition_custom(nums, layout.remainder_route(F.col("num"), 2, 4), 4)


EVEN_ODD_LAYOUT_SQL = """
SELECT num_id, num, CASE num % 2 WHEN 1 THEN 1 WHEN -1 THEN 3 ELSE 0 END AS partition
FROM int_feed
"""


def views_by_url(spark: SparkSession, base: str, num_partitions: int | None = None) -> DataFrame:
    """Page views with equal URL brought into one partition (by default as many
    partitions as the session's shuffle width)."""
    views = read_table(spark, base, "page_views", "ingest_seq", "url")
    return layout.key_by(views, "url", num_partitions)


def views_spread(spark: SparkSession, base: str, num_partitions: int = 4) -> DataFrame:
    """Page views spread evenly over ``num_partitions`` partitions, unchanged."""
    views = read_table(spark, base, "page_views", "ingest_seq")
    return layout.rebalance(views, num_partitions)


# ---------------------------------------------------------------- literal tables

PAGE_KIND_SCHEMA = T.StructType([T.StructField("path", T.StringType(), False),
                                 T.StructField("page_kind", T.StringType(), False)])
# Page kinds of the landing site's URL paths.
PAGE_KINDS = [("./home", "home"), ("./cart", "cart"), ("./prod", "product"),
              ("./search", "search"), ("./fav", "favourite")]


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A typed table from literal records, tuples or scalars written into the job."""
    if isinstance(schema, T.DataType) and not isinstance(schema, T.StructType):
        return spark.createDataFrame([(r,) for r in rows],
                                     T.StructType([T.StructField("value", schema)]))
    return spark.createDataFrame(rows, schema)


def views_per_page_kind(spark: SparkSession, base: str) -> DataFrame:
    """Page views per kind of page, the kinds coming from a literal lookup table.

    The lookup has a fixed handful of rows, so it is broadcast; URLs whose path
    (the part before ``?``) is not in it count as ``other``.
    """
    kinds = from_rows(spark, PAGE_KINDS, PAGE_KIND_SCHEMA)
    views = read_table(spark, base, "page_views", "url")
    paths = views.select(F.substring_index(F.col("url"), "?", 1).alias("path"))
    joined = paths.join(F.broadcast(kinds), "path", "left")
    return (joined.groupBy(F.coalesce(F.col("page_kind"), F.lit("other")).alias("page_kind"))
            .agg(F.count(F.lit(1)).alias("views")))


VIEWS_PER_PAGE_KIND_SQL = """
WITH k(path, page_kind) AS (VALUES ('./home', 'home'), ('./cart', 'cart'),
                                   ('./prod', 'product'), ('./search', 'search'),
                                   ('./fav', 'favourite'))
SELECT coalesce(k.page_kind, 'other') AS page_kind, count(*) AS views
FROM page_views v LEFT JOIN k ON split_part(v.url, '?', 1) = k.path
GROUP BY ALL
"""
