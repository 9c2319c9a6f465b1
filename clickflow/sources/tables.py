"""Declared schemas and readers for the landed click-stream tables.

Every reader selects only the columns a job needs, so Catalyst prunes the
Parquet scan to them, and takes the folder holding the tables as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_VIEWS = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("view_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_sex", T.StringType()),
    T.StructField("user_age", T.IntegerType()),
])

PROFILE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_sex", T.StringType()),
    T.StructField("user_age", T.IntegerType()),
    T.StructField("changed_ms", T.LongType()),
])

VISITS = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

KEY_VALUES = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("pair_key", T.StringType()),
    T.StructField("pair_value", T.IntegerType()),
    T.StructField("tag", T.StringType()),
])

INT_FEED = T.StructType([
    T.StructField("num_id", T.LongType()),
    T.StructField("instance", T.IntegerType()),
    T.StructField("num", T.IntegerType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
])

SCHEMAS = {
    "page_views": PAGE_VIEWS,
    "text_lines": TEXT_LINES,
    "user_profiles": USER_PROFILES,
    "profile_changes": PROFILE_CHANGES,
    "visits": VISITS,
    "key_values": KEY_VALUES,
    "int_feed": INT_FEED,
    "topic_messages": TOPIC_MESSAGES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read one landed table; with ``columns``, only those are scanned."""
    df = spark.read.parquet(table_path(base, name))
    if columns:
        df = df.select(*columns)
    return df
