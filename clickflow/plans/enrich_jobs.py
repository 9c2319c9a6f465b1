"""Enrichment of visits from the user dimension and its change feed.

A version of a user is a row of the change feed. The version current at time t
is the user's change with the greatest ``changed_ms <= t``, ties to the greatest
``change_id``; replayed changes are identical rows. Unknown users get an empty
sex and age 0; a matched null stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.operators import enrich, scan, sequence
from clickflow.sources.tables import read_table

GRACE_MS = 5_000
DIM_VALUES = ["user_sex", "user_age"]
DEFAULTS = {"user_sex": "", "user_age": 0}


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profile_changes",
                      "change_id", "user_id", "user_sex", "user_age", "changed_ms")


def _visits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "visits", "visit_id", "user_id", "user_name", "ts_ms")


def latest_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The change feed folded into the latest row per user, in arrival order."""
    return enrich.latest_per_key(_changes(spark, base), "user_id", ["change_id"],
                                 ["user_sex", "user_age", "changed_ms"]).select(
        "user_id", "user_sex", "user_age", "changed_ms", "change_id")


LATEST_PROFILES_SQL = """
SELECT user_id, r.user_sex, r.user_age, r.changed_ms, r.change_id
FROM (SELECT user_id, arg_max({'user_sex': user_sex, 'user_age': user_age,
                               'changed_ms': changed_ms, 'change_id': change_id}, change_id) AS r
      FROM profile_changes GROUP BY user_id)
"""


def visits_with_latest_profile(spark: SparkSession, base: str,
                               max_broadcast_rows: int = enrich.DEFAULT_MAX_BROADCAST_ROWS
                               ) -> DataFrame:
    """Every visit with its user's latest sex and age; defaults for unknown users.

    The dimension is shipped to every task when the change feed itself (an upper
    bound on the number of users in it) is within ``max_broadcast_rows``.
    """
    changes = _changes(spark, base)
    latest = enrich.latest_per_key(changes, "user_id", ["change_id"], DIM_VALUES)
    bound = changes.count()
    out = enrich.lookup_latest(_visits(spark, base), latest, "user_id", DIM_VALUES, DEFAULTS,
                               row_bound=bound, max_broadcast_rows=max_broadcast_rows)
    return out.select("visit_id", "user_id", "user_name", *DIM_VALUES)


VISITS_WITH_LATEST_PROFILE_SQL = """
WITH l AS (
  SELECT user_id, arg_max({'s': user_sex, 'a': user_age}, change_id) AS r
  FROM profile_changes WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT v.visit_id, v.user_id, v.user_name,
       CASE WHEN l.user_id IS NULL THEN '' ELSE l.r.s END AS user_sex,
       CASE WHEN l.user_id IS NULL THEN 0 ELSE l.r.a END AS user_age
FROM visits v LEFT JOIN l ON v.user_id = l.user_id
"""


def _looked_up(spark: SparkSession, base: str, grace_ms: int | None,
               bucket_rows: int) -> DataFrame:
    return enrich.as_of_lookup(_visits(spark, base), _changes(spark, base), "user_id", "ts_ms",
                               "changed_ms", "change_id", DIM_VALUES, grace_ms=grace_ms,
                               bucket_rows=bucket_rows)


def visits_as_of(spark: SparkSession, base: str,
                 bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every visit with the user's version current at the visit's event time."""
    found = _looked_up(spark, base, None, bucket_rows)
    return found.select("visit_id", "user_id",
                        *enrich.with_defaults(F.col("now"), DIM_VALUES, DEFAULTS),
                        F.col("now").isNotNull().alias("matched"))


# The lookup in SQL: the greatest (changed_ms, change_id) at or before t.
_AS_OF_SQL = """
WITH c AS (SELECT * FROM profile_changes WHERE user_id IS NOT NULL),
a AS (
  SELECT v.visit_id, v.user_id, v.user_name, v.ts_ms,
         (SELECT arg_max({'s': c.user_sex, 'a': c.user_age}, (c.changed_ms, c.change_id))
          FROM c WHERE c.user_id = v.user_id AND c.changed_ms <= v.ts_ms) AS now,
         (SELECT count(*) FROM c WHERE c.user_id = v.user_id AND c.changed_ms <= v.ts_ms) AS n_now,
         (SELECT arg_max({'s': c.user_sex, 'a': c.user_age}, (c.changed_ms, c.change_id))
          FROM c WHERE c.user_id = v.user_id AND c.changed_ms <= v.ts_ms + 5000) AS later,
         (SELECT count(*) FROM c WHERE c.user_id = v.user_id
                                  AND c.changed_ms <= v.ts_ms + 5000) AS n_later
  FROM visits v
)
"""

VISITS_AS_OF_SQL = _AS_OF_SQL + """
SELECT visit_id, user_id,
       CASE WHEN n_now > 0 THEN now.s ELSE '' END AS user_sex,
       CASE WHEN n_now > 0 THEN now.a ELSE 0 END AS user_age,
       n_now > 0 AS matched
FROM a
"""


def deferred_visits(spark: SparkSession, base: str, grace_ms: int = GRACE_MS,
                    bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Visits whose user was unknown at their time, looked up again ``grace_ms`` later."""
    found = _looked_up(spark, base, grace_ms, bucket_rows).where(F.col("now").isNull())
    return found.select("visit_id", "user_id",
                        *enrich.with_defaults(F.col("later"), DIM_VALUES, DEFAULTS),
                        F.col("later").isNotNull().alias("matched"))


DEFERRED_VISITS_SQL = _AS_OF_SQL + """
SELECT visit_id, user_id,
       CASE WHEN n_later > 0 THEN later.s ELSE '' END AS user_sex,
       CASE WHEN n_later > 0 THEN later.a ELSE 0 END AS user_age,
       n_later > 0 AS matched
FROM a WHERE n_now = 0
"""


def enriched_visits(spark: SparkSession, base: str, grace_ms: int = GRACE_MS,
                    bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every visit once: the version current at its time, or, for a user not yet
    known, the version current ``grace_ms`` later; ``deferred`` marks the latter."""
    found = _looked_up(spark, base, grace_ms, bucket_rows)
    deferred = F.col("now").isNull()
    chosen = F.when(deferred, F.col("later")).otherwise(F.col("now"))
    return found.select("visit_id", "user_id", "user_name",
                        *enrich.with_defaults(chosen, DIM_VALUES, DEFAULTS),
                        deferred.alias("deferred"))


ENRICHED_VISITS_SQL = _AS_OF_SQL + """
SELECT visit_id, user_id, user_name,
       CASE WHEN n_now > 0 THEN now.s WHEN n_later > 0 THEN later.s ELSE '' END AS user_sex,
       CASE WHEN n_now > 0 THEN now.a WHEN n_later > 0 THEN later.a ELSE 0 END AS user_age,
       n_now = 0 AS deferred
FROM a
"""


# ---------------------------------------------------------------- user table

def user_snapshot(users: DataFrame) -> DataFrame:
    """The user table as one row per user, a missing age read as 0 (``getInt``)."""
    return users.select("user_id", "user_name", "user_sex",
                        F.coalesce(F.col("user_age"), F.lit(0)).cast("int").alias("user_age"))


def user_table_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot of the user table (here its landed copy; see ``sources.jdbc``)."""
    return user_snapshot(read_table(spark, base, "user_profiles",
                                    "user_id", "user_name", "user_sex", "user_age"))


USER_TABLE_SNAPSHOT_SQL = """
SELECT user_id, user_name, user_sex, coalesce(user_age, 0) AS user_age FROM user_profiles
"""


def visits_with_user_table(spark: SparkSession, base: str, users: DataFrame | None = None,
                           max_broadcast_rows: int = enrich.DEFAULT_MAX_BROADCAST_ROWS
                           ) -> DataFrame:
    """Every visit with sex and age from the user table; defaults for unknown users."""
    if users is None:
        users = read_table(spark, base, "user_profiles",
                           "user_id", "user_name", "user_sex", "user_age")
    snap = user_snapshot(users)
    out = enrich.lookup_latest(_visits(spark, base), snap, "user_id", DIM_VALUES, DEFAULTS,
                               row_bound=users.count(), max_broadcast_rows=max_broadcast_rows)
    return out.select("visit_id", "user_id", "user_name", *DIM_VALUES)


VISITS_WITH_USER_TABLE_SQL = """
SELECT v.visit_id, v.user_id, v.user_name,
       CASE WHEN u.user_id IS NULL THEN '' ELSE u.user_sex END AS user_sex,
       CASE WHEN u.user_id IS NULL THEN 0 ELSE coalesce(u.user_age, 0) END AS user_age
FROM visits v LEFT JOIN user_profiles u ON v.user_id = u.user_id
"""


def upsert_profiles(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed to the user table as upserts by ``user_id``.

    The latest change per user wins (replays change nothing); an unknown user is
    inserted with a null name; users never changed keep their stored row.
    """
    latest = enrich.latest_per_key(changes.where(F.col("user_id").isNotNull()), "user_id",
                                   ["change_id"], DIM_VALUES)
    latest = latest.select("user_id", *[F.col(v).alias(f"__c_{v}") for v in DIM_VALUES],
                           F.lit(True).alias("__changed"))
    merged = users.join(latest, "user_id", "full_outer")
    changed = F.col("__changed").isNotNull()
    return merged.select("user_id", "user_name", *[
        F.when(changed, F.col(f"__c_{v}")).otherwise(F.col(v)).alias(v) for v in DIM_VALUES])


def upserted_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The user table after merging the whole change feed."""
    users = read_table(spark, base, "user_profiles", "user_id", "user_name", "user_sex", "user_age")
    return upsert_profiles(users, _changes(spark, base))


UPSERTED_PROFILES_SQL = """
WITH l AS (
  SELECT user_id, arg_max({'s': user_sex, 'a': user_age}, change_id) AS r
  FROM profile_changes WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT coalesce(u.user_id, l.user_id) AS user_id, u.user_name,
       CASE WHEN l.user_id IS NULL THEN u.user_sex ELSE l.r.s END AS user_sex,
       CASE WHEN l.user_id IS NULL THEN u.user_age ELSE l.r.a END AS user_age
FROM user_profiles u FULL OUTER JOIN l ON u.user_id = l.user_id
"""


def profile_history(spark: SparkSession, base: str, bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The sex and age each user had at any time: one row per version, which holds from
    ``valid_from`` up to but not including ``valid_to`` (null for the last).

    Of the changes of one user and millisecond, the one with the greatest ``change_id`` is
    the version. Users who change often are split over ranges of time."""
    changes = _changes(spark, base).where(F.col("user_id").isNotNull())
    versions = changes.groupBy("user_id", F.col("changed_ms").alias("valid_from")).agg(
        F.max_by(F.struct(*DIM_VALUES), "change_id").alias("values")).withColumn("backwards", -F.col("valid_from"))
    # Read backwards, the version before is the next one.
    ended = sequence.with_previous(versions, ["user_id"], ["backwards"], ["valid_from"], "next", bucket_rows)
    return ended.select("user_id", "valid_from", F.col("next.valid_from").alias("valid_to"),
                        *[F.col("values")[c].alias(c) for c in DIM_VALUES])


PROFILE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (user_id, changed_ms) * FROM profile_changes WHERE user_id IS NOT NULL
           ORDER BY user_id, changed_ms, change_id DESC)
SELECT user_id, changed_ms AS valid_from,
       lead(changed_ms) OVER (PARTITION BY user_id ORDER BY changed_ms) AS valid_to, user_sex, user_age FROM v
"""


def user_table_changes(spark: SparkSession, base: str) -> DataFrame:
    """The users added, changed and deleted between each read of the polled user table and
    the one before it.

    A user's rows are put in order of the reads, one row per read at most; a user missing
    from the next read was deleted, one missing from the read before was added."""
    polls = read_table(spark, base, "user_polls", "read_id", "polled_at", "user_id", "user_name", "user_sex", "user_age")
    # One row per read of the table.
    in_time = Window.orderBy("polled_at")
    times = polls.select("polled_at").distinct().select(
        "polled_at", F.lag("polled_at").over(in_time).alias("read_before"), F.lead("polled_at").over(in_time).alias("read_after"))
    fields = F.struct("user_name", "user_sex", F.coalesce("user_age", F.lit(0)).alias("user_age"))
    rows = (polls.groupBy("user_id", "polled_at").agg(F.max_by(fields, "read_id").alias("user"))
            .join(enrich.broadcast_if_bounded(times, times.count()), "polled_at"))
    by_read = Window.partitionBy("user_id").orderBy("polled_at")
    rows = rows.select("*", F.lag(F.struct("polled_at", "user")).over(by_read).alias("before"),
                       F.lead("polled_at").over(by_read).alias("seen_next"))
    known_before = F.coalesce(F.col("before.polled_at") == F.col("read_before"), F.lit(False))
    here = F.when(F.col("read_before").isNull(), None).when(~known_before, "added").when(
        ~F.col("before.user").eqNullSafe(F.col("user")), "changed")
    gone = F.col("read_after").isNotNull() & ~F.coalesce(F.col("seen_next") == F.col("read_after"), F.lit(False))
    nobody = F.lit(None).cast(rows.schema["user"].dataType)
    events = F.array(F.struct("polled_at", here.alias("change"), "user"),
                     F.struct(F.col("read_after").alias("polled_at"), F.when(gone, "deleted").alias("change"), nobody.alias("user")))
    return (rows.select("user_id", F.explode(events).alias("e")).where(F.col("e.change").isNotNull())
            .select("e.polled_at", "user_id", "e.change", "e.user.user_name", "e.user.user_sex", "e.user.user_age"))


USER_TABLE_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT ON (polled_at, user_id) polled_at, user_id, user_name, user_sex, coalesce(user_age, 0) AS user_age
           FROM user_polls ORDER BY polled_at, user_id, read_id DESC),
     t AS (SELECT polled_at, lag(polled_at) OVER (ORDER BY polled_at) AS earlier FROM (SELECT DISTINCT polled_at FROM u)),
     b AS (SELECT t.polled_at, user_id, user_name, user_sex, user_age FROM u JOIN t ON u.polled_at = t.earlier),
     a AS (SELECT u.* FROM u JOIN t USING (polled_at) WHERE earlier IS NOT NULL)
SELECT coalesce(a.polled_at, b.polled_at) AS polled_at, coalesce(a.user_id, b.user_id) AS user_id,
       CASE WHEN b.user_id IS NULL THEN 'added' WHEN a.user_id IS NULL THEN 'deleted' ELSE 'changed' END AS change,
       a.user_name, a.user_sex, a.user_age
FROM a FULL JOIN b ON a.polled_at = b.polled_at AND a.user_id = b.user_id
WHERE a.user_id IS NULL OR b.user_id IS NULL
   OR (a.user_name, a.user_sex, a.user_age) IS DISTINCT FROM (b.user_name, b.user_sex, b.user_age)
"""
