"""Windowed page-view jobs: counts and top URLs per sliding window, watermarks, reports.

Every job takes the Spark session and the folder holding the tables. Each
``*_SQL`` constant states the same result in plain SQL over tables registered
under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.text import ms_text, url_count_text
from clickflow.operators import heavy_hitters as hh
from clickflow.operators import watermark as wm
from clickflow.operators import windows as win
from clickflow.sources.tables import read_table

TEN_SECONDS, FIVE_SECONDS = 10_000, 5_000
ONE_HOUR, HALF_HOUR = 3_600_000, 1_800_000
TOP_N = 2
# Rule line and labels of the printed top-N report ("window end time", "views").
REPORT_RULE = "=" * 38
REPORT_END_LABEL = "窗口结束时间："
REPORT_VIEWS_LABEL = " 浏览量:"


def _views(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, "page_views", *cols)


# ---------------------------------------------------------------- top URLs

def hourly_top_urls(spark: SparkSession, base: str) -> DataFrame:
    """The two most viewed URLs in each hour-long window sliding by 30 minutes."""
    views = _views(spark, base, "url", "ts_ms")
    return win.window_top_n(views, "ts_ms", "url", ONE_HOUR, HALF_HOUR, TOP_N)


def _top_urls_sql(size: int, slide: int) -> str:
    return f"""
WITH w AS (
  SELECT url, (ts_ms - (ts_ms % {slide} + {slide}) % {slide}) - i * {slide} AS window_start
  FROM page_views, range(0, {size // slide}) AS r(i)
  WHERE ts_ms IS NOT NULL
), c AS (
  SELECT window_start, window_start + {size} AS window_end, url, count(*) AS view_count
  FROM w GROUP BY ALL
)
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start
            ORDER BY view_count DESC, url ASC NULLS LAST) AS INTEGER) AS rank,
       url, view_count
FROM c QUALIFY rank <= {TOP_N}
"""


HOURLY_TOP_URLS_SQL = _top_urls_sql(ONE_HOUR, HALF_HOUR)


def ten_second_top_urls(spark: SparkSession, base: str) -> DataFrame:
    """Top two URLs per 10-second window sliding by 5 seconds, counting every event."""
    return (win.top_n(sliding_url_counts(spark, base), "window_start", "url", "view_count", TOP_N)
            .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "url", "view_count"))


TEN_SECOND_TOP_URLS_SQL = _top_urls_sql(TEN_SECONDS, FIVE_SECONDS)


# ---------------------------------------------------------------- counts

def sliding_url_counts(spark: SparkSession, base: str) -> DataFrame:
    """Views per URL in each 10-second window sliding by 5 seconds, with bounds."""
    views = _views(spark, base, "url", "ts_ms")
    return (win.short_window_pairs(views, "ts_ms", "url", TEN_SECONDS, FIVE_SECONDS)
            .groupBy("window_start", "window_end", "url").agg(F.count(F.lit(1)).alias("view_count")))


SLIDING_URL_COUNTS_SQL = f"""
SELECT window_start, window_start + {TEN_SECONDS} AS window_end, url, count(*) AS view_count
FROM (SELECT url, (ts_ms - (ts_ms % 5000 + 5000) % 5000) - i * 5000 AS window_start
      FROM page_views, range(0, 2) AS r(i) WHERE ts_ms IS NOT NULL)
GROUP BY ALL
"""


def _duck_ms_text(col: str) -> str:
    """SQL text of epoch ms ``col`` as ``yyyy-MM-dd HH:mm:ss.f`` (trailing zeros cut)."""
    return (f"(strftime(make_timestamp({col} * 1000), '%Y-%m-%d %H:%M:%S.') || "
            f"CASE WHEN {col} % 1000 = 0 THEN '0' "
            f"ELSE rtrim(lpad(CAST({col} % 1000 AS VARCHAR), 3, '0'), '0') END)")


_Q = "'"
_URL_RECORD_SQL = (_Q + "UrlViewCount{url=" + _Q * 3 + " || coalesce(url, 'null') || "
                   + _Q * 3 + ", count=' || view_count || ', windowStart=' || "
                   + _duck_ms_text("window_start") + " || ', windowEnd=' || "
                   + _duck_ms_text("window_end") + " || '}'")

# Count per URL and window with the record text, as the windowed aggregate emits it.
WINDOWED_URL_RECORDS_SQL = f"""
WITH c AS ({SLIDING_URL_COUNTS_SQL})
SELECT url, view_count, window_start, window_end, {_URL_RECORD_SQL} AS line FROM c
"""

URL_COUNT_LINES_SQL = f"""
WITH c AS ({SLIDING_URL_COUNTS_SQL})
SELECT window_start, url, {_URL_RECORD_SQL} AS line FROM c
"""


def url_count_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each windowed URL count rendered as its record text."""
    counts = sliding_url_counts(spark, base)
    return counts.select("window_start", "url",
                         url_count_text("url", "view_count", "window_start",
                                        "window_end").alias("line"))


# ---------------------------------------------------------------- watermarks

def event_times(spark: SparkSession, base: str) -> DataFrame:
    """Event time and zero-disorder watermark of each page view, flagging late ones."""
    views = _views(spark, base, "ingest_seq", "ts_ms")
    return (wm.with_event_time(views, "ingest_seq", "ts_ms")
            .select("ingest_seq", "event_time", "watermark_ms", "is_late"))


EVENT_TIMES_SQL = """
SELECT ingest_seq, make_timestamp(ts_ms * 1000) AS event_time, m - 1 AS watermark_ms,
       coalesce(ts_ms <= m - 1, false) AS is_late
FROM (SELECT ingest_seq, ts_ms,
             max(ts_ms) OVER (ORDER BY ingest_seq
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM page_views WHERE ts_ms IS NOT NULL)
"""


def _paired(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    views = _views(spark, base, "ingest_seq", "ts_ms", *cols)
    return wm.windows_with_lateness(views, "ingest_seq", "ts_ms", TEN_SECONDS, FIVE_SECONDS)


def dropped_late_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The (event, window) pairs a zero-disorder watermark leaves out of closed windows."""
    pairs = _paired(spark, base, "view_id", "url")
    return (pairs.where(F.col("dropped"))
            .select("ingest_seq", "view_id", "url", "ts_ms", "window_start", "window_end",
                    "watermark_ms"))


def _pairs_sql(slide: int) -> str:
    """Every (view, window) pair of windows twice as long as ``slide``, with the greatest earlier time."""
    return f"""
WITH m AS (
  SELECT *, max(ts_ms) OVER (ORDER BY ingest_seq
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM page_views WHERE ts_ms IS NOT NULL
), p AS (
  SELECT *, (ts_ms - (ts_ms % {slide} + {slide}) % {slide}) - i * {slide} AS window_start
  FROM m, range(0, 2) AS r(i)
)
"""


_PAIRS_SQL = _pairs_sql(FIVE_SECONDS)

DROPPED_LATE_PAIRS_SQL = _PAIRS_SQL + """
SELECT ingest_seq, view_id, url, ts_ms, window_start, window_start + 10000 AS window_end,
       watermark_ms
FROM p WHERE window_start + 10000 <= watermark_ms
"""


def on_time_top_urls(spark: SparkSession, base: str) -> DataFrame:
    """Top two URLs per 10-second window sliding by 5 s, late events dropped from closed windows."""
    pairs = _paired(spark, base, "url").where(~F.col("dropped"))
    counts = (pairs.groupBy("window_start", "window_end", "url")
              .agg(F.count(F.lit(1)).alias("view_count")))
    return (win.top_n(counts, "window_start", "url", "view_count", TOP_N)
            .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                    "url", "view_count"))


def _on_time_top_sql(slide: int) -> str:
    return _pairs_sql(slide) + f"""
, c AS (
  SELECT window_start, window_start + {2 * slide} AS window_end, url, count(*) AS view_count
  FROM p WHERE watermark_ms IS NULL OR window_start + {2 * slide} > watermark_ms GROUP BY ALL
)
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start
            ORDER BY view_count DESC, url ASC NULLS LAST) AS INTEGER) AS rank,
       url, view_count
FROM c QUALIFY rank <= {TOP_N}
"""


ON_TIME_TOP_URLS_SQL = _on_time_top_sql(FIVE_SECONDS)


def _report_sql(top_sql: str) -> str:
    """The printed reports of a top-N query, in SQL."""
    rule = "repeat('=', 38) || chr(10)"
    line = ("'No.' || rank || ' url:' || coalesce(url, 'null') || '" + REPORT_VIEWS_LABEL
            + "' || view_count || chr(10)")
    return (f"SELECT window_end, {rule} || '{REPORT_END_LABEL}' || "
            f"{_duck_ms_text('window_end')} || chr(10) || "
            f"string_agg({line}, '' ORDER BY rank) || {rule} AS report "
            f"FROM ({top_sql}) GROUP BY window_end")


def render_top_report(top: DataFrame) -> DataFrame:
    """One text block per window: rule, window end, one line per rank, rule.

    Every line ends with a line feed; a null URL prints as ``null``. A window has
    at most ``n`` ranked rows, so gathering them per window is bounded.
    """
    line = F.concat(F.lit("No."), F.col("rank").cast("string"), F.lit(" url:"),
                    F.coalesce(F.col("url"), F.lit("null")), F.lit(REPORT_VIEWS_LABEL),
                    F.col("view_count").cast("string"), F.lit("\n"))
    ranked = top.select("window_end", F.struct("rank", line.alias("line")).alias("r"))
    lines = F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda x: x["line"]), "")
    rule = F.lit(REPORT_RULE + "\n")
    return (ranked.groupBy("window_end")
            .agg(F.concat(rule, F.lit(REPORT_END_LABEL), ms_text(F.col("window_end")), F.lit("\n"),
                          lines, rule).alias("report")))


def top_url_reports(spark: SparkSession, base: str) -> DataFrame:
    """The printed report of every window of ``on_time_top_urls``."""
    return render_top_report(on_time_top_urls(spark, base))


TOP_URL_REPORTS_SQL = _report_sql(ON_TIME_TOP_URLS_SQL)
# The same for hour-long windows sliding by 30 minutes.
ON_TIME_HOURLY_REPORTS_SQL = _report_sql(_on_time_top_sql(HALF_HOUR))


# ---------------------------------------------------------------- approximate

def hourly_heavy_urls(spark: SparkSession, base: str) -> DataFrame:
    """URLs holding at least 1% of an hour-long window's views, with estimates.

    Every URL with at least 1% of its window is returned, none under 0.9%, and
    each estimate is within 0.1% of the window's views. Only bounded summaries
    per task and window cross the shuffle.
    """
    views = _views(spark, base, "url", "ts_ms")
    pairs = win.assign_windows(views, "ts_ms", ONE_HOUR, HALF_HOUR)
    found = hh.heavy_hitters(pairs, "url", min_share=0.01, max_error=0.001,
                             group="window_start")
    return found.select("window_start", (F.col("window_start") + F.lit(ONE_HOUR))
                        .alias("window_end"), "url", "n_est")
