"""Stream enrichment of facts from a dimension change feed, with event-time timers.

Facts and dimension changes are unioned into one stream keyed by a group of users
(the hash of ``user_id``), so the dimension is delivered to exactly the lookups that
need it and never has to fit in one task's memory. Every key costs several calls into
the state store, whatever it holds, so their number does not grow with the users. Per
group, the processor keeps:

* ``versions``: its users' dimension versions still needed (list state), and
* ``pending``: facts waiting for their answer (list state; an entry holds many facts, each
  as ``visit_id, user_id, user_name, ts_ms``),

and one event-time timer at a time, set to the next moment a waiting fact can be
answered. A fact is answered when the watermark passes its time: with the
version current at ``ts`` if there is one, otherwise it waits until the
watermark passes ``ts + grace`` and takes the version current then, or the
defaults. Each fact is emitted exactly once and then removed from state.

The watermark is set on the union, so a quiet dimension cannot stall it; its
delay must cover how late either input can arrive, because the answer is only
final once no earlier version can still come.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from clickflow.session import ship_by_value, ship_package, use_rocksdb

OUTPUT = T.StructType([
    T.StructField("visit_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()), T.StructField("user_sex", T.StringType()),
    T.StructField("user_age", T.IntegerType()), T.StructField("deferred", T.BooleanType()),
    T.StructField("matched", T.BooleanType()),
])
_VERSION = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("changed_ms", T.LongType()), T.StructField("change_id", T.LongType()),
    T.StructField("user_sex", T.StringType()), T.StructField("user_age", T.IntegerType()),
])
_SETTLED = T.StructType([T.StructField("watermark", T.LongType())])
_FACTS = T.StructType([T.StructField("facts", T.StringType())])
FACTS_PER_ENTRY = 5_000


def _pack(facts: list[tuple]) -> list[tuple]:
    """Waiting facts as entries of a list state, many to an entry: each entry passes between
    Python and the state store on its own."""
    return [(json.dumps(facts[i:i + FACTS_PER_ENTRY]),) for i in range(0, len(facts), FACTS_PER_ENTRY)]


def _unpack(entries: Iterator[tuple]) -> Iterator[list]:
    for entry in entries:
        yield from json.loads(entry[0])


def _current(versions: Sequence[tuple], t: int):
    """The last of a user's versions, sorted by time, that is not after ``t``."""
    known = bisect_right(versions, t, key=lambda v: v[1])
    return versions[known - 1] if known else None


class DeferredLookup(StatefulProcessor):
    """Answers each fact once, at its time or after ``grace_ms``, from the versions
    of its user. A key is a group of users."""

    def __init__(self, grace_ms: int = 5000, default_sex: str = "", default_age: int = 0):
        self.grace_ms = grace_ms
        self.default_sex = default_sex
        self.default_age = default_age

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = handle.getListState("versions", _VERSION)
        self.pending = handle.getListState("pending", _FACTS)
        # The watermark this key was last settled at: every timer of a key that
        # expires in one micro-batch sees the same watermark, and the first one
        # settles all of them.
        self.settled = handle.getValueState("settled", _SETTLED)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new_versions, new_facts = [], []
        for pdf in rows:
            # Columns the other kind of row leaves null arrive as floats; restore integers.
            dims = pdf[pdf["kind"] == 0]
            for user, t, c, sex, age in dims[["user_id", "changed_ms", "change_id", "user_sex", "user_age"]
                                             ].itertuples(index=False, name=None):
                new_versions.append((user, int(t), int(c), None if pd.isna(sex) else sex,
                                     None if pd.isna(age) else int(age)))
            facts = pdf[pdf["kind"] == 1]
            for v, user, name, ts in facts[["visit_id", "user_id", "user_name", "ts_ms"]].itertuples(
                    index=False, name=None):
                new_facts.append((int(v), user, None if pd.isna(name) else name, int(ts)))
        if new_versions:
            self.versions.appendList(new_versions)
        if new_facts:
            self.pending.appendList(_pack(new_facts))
            # New facts must be looked at even if the watermark has not moved.
            self.settled.clear()
            # One timer, at the earliest new fact; settling schedules the next.
            self.handle.registerTimer(min(fact[3] for fact in new_facts))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        done = self.settled.get()
        if done is not None and done[0] == watermark:
            return
        self.settled.update((watermark,))
        versions = defaultdict(list)
        for version in self.versions.get():
            versions[version[0]].append(tuple(version))
        for of_user in versions.values():
            of_user.sort(key=lambda v: v[1:3])
        waiting, out = [], []
        for visit_id, user_id, user_name, ts in _unpack(self.pending.get()):
            of_user = versions.get(user_id, ())
            now = _current(of_user, ts)
            if ts <= watermark and now is not None:
                out.append((visit_id, user_id, user_name, now[3], now[4], False, True))
            elif ts + self.grace_ms <= watermark:
                later = _current(of_user, ts + self.grace_ms)
                if later is not None:
                    out.append((visit_id, user_id, user_name, later[3], later[4], True, True))
                else:
                    out.append((visit_id, user_id, user_name, self.default_sex, self.default_age,
                                True, False))
            else:
                waiting.append((visit_id, user_id, user_name, ts))
        if out:
            self.pending.clear()
            if waiting:
                self.pending.put(_pack(waiting))
        if waiting:
            # The next moment a waiting fact can be answered: its time, or its
            # time plus the grace once the first lookup has failed.
            self.handle.registerTimer(min(ts if ts > watermark else ts + self.grace_ms
                                          for *_, ts in waiting))
        self._prune(versions, waiting, watermark)
        if out:
            yield pd.DataFrame(out, columns=OUTPUT.names)

    def _prune(self, versions: dict[str, list[tuple]], waiting: list[tuple], watermark: int) -> None:
        """Keep versions a waiting or future fact can still ask for."""
        floors: dict[str, int] = {}
        for _, user_id, _, ts in waiting:
            floors[user_id] = min(ts, floors.get(user_id, watermark))
        keep = []
        for user_id, of_user in versions.items():
            known = bisect_right(of_user, floors.get(user_id, watermark), key=lambda v: v[1])
            keep.extend(of_user[max(known - 1, 0):])
        if len(keep) == sum(map(len, versions.values())):
            return
        self.versions.clear()
        if keep:
            self.versions.put(keep)

    def close(self) -> None:
        pass


def tagged_union(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Facts (``visit_id, user_id, user_name, ts_ms``) and changes
    (``change_id, user_id, user_sex, user_age, changed_ms``) as one stream with an
    event time ``t`` and ``kind`` 1 for facts, 0 for changes."""
    f = facts.select("visit_id", "user_id", "user_name", "ts_ms",
                     F.col("ts_ms").alias("t"), F.lit(1).alias("kind"))
    d = changes.where(F.col("user_id").isNotNull()).select(
        "change_id", "user_id", "user_sex", "user_age", "changed_ms",
        F.col("changed_ms").alias("t"), F.lit(0).alias("kind"))
    return f.unionByName(d, allowMissingColumns=True)


def enrich_stream(facts: DataFrame, changes: DataFrame, grace_ms: int = 5000,
                  delay: str = "2 hours", groups: int = 1024) -> DataFrame:
    """Every fact once, enriched as of its event time or ``grace_ms`` later.

    Output: ``visit_id, user_id, user_name, user_sex, user_age, deferred, matched``.
    Facts without a ``user_id`` get the defaults at once, outside the keyed state.
    Users are dealt into ``groups`` keys of the state; a task holds one group's waiting
    facts and versions at a time. A restarted query must keep their number.
    Requires the RocksDB state store provider.
    """
    spark = facts.sparkSession
    ship_package(spark)
    ship_by_value(__name__)
    use_rocksdb(spark, required=True)
    lookup = DeferredLookup(grace_ms)
    nobody = facts.where(F.col("user_id").isNull()).select(
        "visit_id", "user_id", "user_name", F.lit(lookup.default_sex).alias("user_sex"),
        F.lit(lookup.default_age).alias("user_age"), F.lit(True).alias("deferred"), F.lit(False).alias("matched"))
    rows = tagged_union(facts.where(F.col("user_id").isNotNull()), changes)
    rows = rows.withColumn("user_group", F.pmod(F.xxhash64("user_id"), F.lit(groups)))
    timed = rows.withColumn("event_time", F.timestamp_millis("t")).withWatermark("event_time", delay)
    return timed.groupBy("user_group").transformWithStateInPandas(lookup, OUTPUT, "Append", "EventTime").unionByName(nobody)


def only_deferred(enriched: DataFrame) -> DataFrame:
    """The facts that waited: ``visit_id, user_id, user_sex, user_age, matched``."""
    return enriched.where(F.col("deferred")).select("visit_id", "user_id", "user_sex",
                                                    "user_age", "matched")
