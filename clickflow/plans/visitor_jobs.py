"""Jobs about visitors: page views cleaned of repeated deliveries, sessions, paths and audiences.

A view is a distinct ``view_id`` with the values of its first delivery, the row with the
smallest ``ingest_seq``: replays and resends change nothing in these jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.operators import scan, sequence
from clickflow.operators.reduce import fold_in_order
from clickflow.sources.tables import read_table

PAUSE_MS = 1_800_000
ONE_HOUR = 3_600_000
ONE_DAY = 24 * ONE_HOUR


def first_deliveries(views: DataFrame) -> DataFrame:
    """One row per ``view_id``: its row with the smallest ``ingest_seq``."""
    values = ["ingest_seq", *[c for c in views.columns if c not in ("view_id", "ingest_seq")]]
    first = views.groupBy("view_id").agg(F.min(F.struct(*values)).alias("first"))
    return first.select("view_id", *[F.col("first")[c].alias(c) for c in values])


def _views(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return first_deliveries(read_table(spark, base, "page_views", "view_id", "ingest_seq", *columns))


def cleaned_page_views(spark: SparkSession, base: str) -> DataFrame:
    """The page-view feed without replayed and resent deliveries. A second run on the
    result changes nothing."""
    return _views(spark, base, "user_name", "url", "ts_ms", "received_at")


CLEANED_PAGE_VIEWS_SQL = """
SELECT DISTINCT ON (view_id) view_id, ingest_seq, user_name, url, ts_ms, received_at
FROM page_views ORDER BY view_id, ingest_seq
"""


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's views grouped into sessions, which end after 30 minutes without a view."""
    views = _views(spark, base, "user_name", "ts_ms").where(F.col("user_name").isNotNull())
    return sequence.sessions(views, "user_name", "ts_ms", PAUSE_MS).withColumnRenamed("events", "view_count")


USER_SESSIONS_SQL = f"""
WITH v AS ({CLEANED_PAGE_VIEWS_SQL}), s AS (
  SELECT user_name, ts_ms, coalesce(ts_ms - lag(ts_ms) OVER w > {PAUSE_MS}, true) AS starts
  FROM v WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms)
), n AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_name ORDER BY ts_ms) AS session FROM s
)
SELECT user_name, min(ts_ms) AS session_start, max(ts_ms) AS session_end, count(*) AS view_count
FROM n GROUP BY user_name, session
"""


def page_transitions(spark: SparkSession, base: str, bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """How often a user's next view within 30 minutes went from one URL to another, or the same."""
    views = _views(spark, base, "user_name", "url", "ts_ms").dropna(subset=["user_name", "url", "ts_ms"])
    # Repeated deliveries hardly move the ranges, and the feed can be measured without a shuffle.
    ranges = scan.plan_buckets(read_table(spark, base, "page_views", "ts_ms"), "ts_ms", bucket_rows)
    pairs = sequence.with_previous(views, ["user_name"], ["ts_ms", "ingest_seq"], ["url", "ts_ms"], "before", ranges=ranges)
    return (pairs.where(F.col("ts_ms") - F.col("before.ts_ms") <= PAUSE_MS)
            .groupBy(F.col("before.url").alias("from_url"), F.col("url").alias("to_url")).agg(F.count(F.lit(1)).alias("n")))


PAGE_TRANSITIONS_SQL = f"""
WITH v AS ({CLEANED_PAGE_VIEWS_SQL}), p AS (
  SELECT url, ts_ms, lag(url) OVER w AS from_url, lag(ts_ms) OVER w AS from_ms
  FROM v WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, ingest_seq)
)
SELECT from_url, url AS to_url, count(*) AS n FROM p WHERE ts_ms - from_ms <= {PAUSE_MS} GROUP BY ALL
"""


def session_funnel(views: DataFrame) -> DataFrame:
    """Sessions per UTC day of their start, and how many reach a product page, then the cart,
    then the checkout. ``views``: user_name, url, ts_ms and ingest_seq, each view once.

    Views of one user and half hour are always in the same session, so they are folded into
    one row first; only these rows are put in order per user. A session checks out when a
    cart view lies between its first product view and its last checkout view."""
    at, url = F.struct("ts_ms", "ingest_seq"), F.col("url")
    stretch = Window.partitionBy("user_name", "stretch")
    steps = views.dropna(subset=["user_name", "ts_ms"]).select(
        "user_name", "ts_ms", F.floor(F.col("ts_ms") / F.lit(PAUSE_MS)).alias("stretch"),
        F.when(url.startswith("./prod?id="), at).alias("product"), F.when(url == "./cart", at).alias("cart"),
        F.when(url == "./checkout", at).alias("checkout"))
    between = (F.col("cart") > F.min("product").over(stretch)) & (F.col("cart") < F.max("checkout").over(stretch))
    folded = steps.withColumn("between", between).groupBy("user_name", "stretch").agg(
        F.min("ts_ms").alias("start"), F.max("ts_ms").alias("end"), F.min("product").alias("product"),
        F.min("cart").alias("first_cart"), F.max("cart").alias("last_cart"), F.max("checkout").alias("checkout"),
        F.bool_or("between").alias("between"))
    by_time = Window.partitionBy("user_name").orderBy("stretch")
    starts = F.coalesce(F.col("start") - F.lag("end").over(by_time) > PAUSE_MS, F.lit(True)).cast("long")
    session = Window.partitionBy("user_name", "session")
    product, checkout = F.min("product").over(session), F.max("checkout").over(session)
    # Where both ends are in this stretch, its own views tell; else one of its outer cart views does.
    bought = F.when((F.col("product") == product) & (F.col("checkout") == checkout), F.col("between")).otherwise(
        (F.col("last_cart") > product) & (F.col("first_cart") < checkout))
    sessions = (folded.withColumn("starts", starts)
                .withColumn("session", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumns({"in_cart": F.col("last_cart") > product, "bought": bought})
                .groupBy("user_name", "session").agg(
                    F.min("start").alias("start"), F.min("product").isNotNull().alias("product"),
                    F.bool_or("in_cart").alias("cart"), F.bool_or("bought").alias("checkout")))
    return sessions.groupBy((F.floor(F.col("start") / F.lit(ONE_DAY)) * ONE_DAY).alias("day_start")).agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(step).alias(f"{step}_sessions") for step in ("product", "cart", "checkout")])


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How many sessions per day get from a product page to the cart and on to checkout."""
    return session_funnel(_views(spark, base, "user_name", "url", "ts_ms"))


PURCHASE_FUNNEL_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms, ingest_seq) AS place
  FROM ({CLEANED_PAGE_VIEWS_SQL}) WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
), s AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY place) > {PAUSE_MS}, true) AS starts FROM v
), n AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_name ORDER BY place) AS session FROM s
), p AS (
  SELECT *, min(place) FILTER (WHERE starts_with(url, './prod?id=')) OVER (PARTITION BY user_name, session) AS product FROM n
), c AS (
  SELECT *, min(place) FILTER (WHERE url = './cart' AND place > product) OVER (PARTITION BY user_name, session) AS cart FROM p
), e AS (
  SELECT min(ts_ms) AS start, max(product) AS product, max(cart) AS cart,
         max(place) FILTER (WHERE url = './checkout' AND place > cart) AS checkout
  FROM c GROUP BY user_name, session
)
SELECT start - (start % {ONE_DAY} + {ONE_DAY}) % {ONE_DAY} AS day_start, count(*) AS sessions,
       count(product) AS product_sessions, count(cart) AS cart_sessions, count(checkout) AS checkout_sessions
FROM e GROUP BY 1
"""


def hourly_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Views, distinct visitors and first-time visitors in every hour with a view."""
    hour = (F.floor(F.col("ts_ms") / F.lit(ONE_HOUR)) * ONE_HOUR).alias("hour_start")
    seen = (_views(spark, base, "user_name", "ts_ms").where(F.col("ts_ms").isNotNull())
            .groupBy("user_name", hour).agg(F.count(F.lit(1)).alias("views")))
    known = F.col("user_name").isNotNull()
    first = seen.where(known).groupBy("user_name").agg(F.min("hour_start").alias("hour_start"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    parts = seen.select("hour_start", "views", known.cast("long").alias("visitors"), none.alias("new_visitors")).unionByName(
        first.select("hour_start", none.alias("views"), none.alias("visitors"), one.alias("new_visitors")))
    return parts.groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in ("views", "visitors", "new_visitors")])


HOURLY_VISITORS_SQL = f"""
WITH v AS (SELECT *, ts_ms - (ts_ms % {ONE_HOUR} + {ONE_HOUR}) % {ONE_HOUR} AS hour_start
           FROM ({CLEANED_PAGE_VIEWS_SQL}) WHERE ts_ms IS NOT NULL),
     f AS (SELECT user_name, min(hour_start) AS first_hour FROM v GROUP BY user_name)
SELECT hour_start, count(*) AS views, count(DISTINCT user_name) AS visitors,
       count(DISTINCT user_name) FILTER (WHERE first_hour = hour_start) AS new_visitors
FROM v LEFT JOIN f USING (user_name) GROUP BY hour_start
"""


def url_audience(spark: SparkSession, base: str) -> DataFrame:
    """Viewers of each URL, how many are known to be male or female, and their mean age.

    A viewer's profile is the user-table row with the same name; a name that several
    users share tells nothing."""
    viewers = read_table(spark, base, "page_views", "url", "user_name").dropna().distinct()
    sex, age = F.trim("user_sex"), F.when(F.col("user_age") >= 1, F.col("user_age"))
    people = (read_table(spark, base, "user_profiles", "user_name", "user_sex", "user_age")
              .where(F.col("user_name").isNotNull()).groupBy("user_name")
              .agg(F.count(F.lit(1)).alias("users"), F.min(sex).alias("sex"), F.min(age).alias("age"))
              .where(F.col("users") == 1))
    return viewers.join(people, "user_name", "left").groupBy("url").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("sex").isin("男", "M", "m")).alias("male"),
        F.count_if(F.col("sex").isin("女", "F", "f")).alias("female"), F.avg("age").alias("mean_age"))


URL_AUDIENCE_SQL = """
WITH v AS (SELECT DISTINCT url, user_name FROM page_views WHERE url IS NOT NULL AND user_name IS NOT NULL),
     p AS (SELECT user_name, any_value(trim(user_sex, ' ')) AS sex, any_value(CASE WHEN user_age >= 1 THEN user_age END) AS age
           FROM user_profiles GROUP BY user_name HAVING count(*) = 1)
SELECT url, count(*) AS viewers, count(*) FILTER (WHERE sex IN ('男', 'M', 'm')) AS male,
       count(*) FILTER (WHERE sex IN ('女', 'F', 'f')) AS female, avg(age) AS mean_age
FROM v LEFT JOIN p USING (user_name) GROUP BY url
"""


def add_counts(folded: tuple, pair: tuple) -> tuple:
    """Two (name, number) pairs as one: the name and the sum."""
    return folded[0], folded[1] + pair[1]


def folded_user_clicks(spark: SparkSession, base: str, reduce_pairs=add_counts) -> DataFrame:
    """For every page view, the pairs (user, 1) of its user so far folded by the caller's
    ``reduce_pairs(folded, next)``, in ``ingest_seq`` order; by default, a running count."""
    views = read_table(spark, base, "page_views", "ingest_seq", "user_name")
    pairs = views.select("ingest_seq", F.col("user_name").alias("key"), "user_name", F.lit(1).cast("long").alias("n"))
    return fold_in_order(pairs, ["key"], ["ingest_seq"], ["user_name", "n"], reduce_pairs).drop("key")


FOLDED_USER_CLICKS_SQL = """
SELECT ingest_seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY ingest_seq) AS n FROM page_views
"""
