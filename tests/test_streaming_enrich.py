"""The event-time enrichment stream answers every visit like the table form."""

import os
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from clickflow.plans import enrich_jobs
from clickflow.streaming.enrich import DeferredLookup, enrich_stream
from clickflow.streaming.io import append_to_table, landing_stream
from conftest import multiset


def test_enrich_stream_matches_table(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    visits = spark.read.parquet(f"{sf001}/visits.parquet")
    changes = spark.read.parquet(f"{sf001}/profile_changes.parquet")
    for name, df, order in (("visits", visits, "visit_id"), ("profile_changes", changes, "change_id")):
        lo, hi = df.agg(F.min(order), F.max(order)).first()
        step = (hi - lo) // 3 + 1
        for i in range(3):
            piece = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
            piece.coalesce(1).write.parquet(os.path.join(landing, name, f"part{i}"))
    # A made-up change far in the future closes every timer once all input is in.
    sentinel = spark.createDataFrame([(10**15, "~sentinel", None, None, 4_102_444_800_000)],
                                     "change_id long, user_id string, user_sex string, "
                                     "user_age int, changed_ms long")
    sentinel.write.parquet(os.path.join(landing, "profile_changes", "part9"))
    facts = landing_stream(spark, os.path.join(landing, "visits"), "visits", 1)
    dims = landing_stream(spark, os.path.join(landing, "profile_changes"), "profile_changes", 1)
    out = str(tmp_path / "out")
    q = append_to_table(enrich_stream(facts, dims), out, str(tmp_path / "ckpt"))
    q.awaitTermination(600)
    assert q.exception() is None
    got = spark.read.parquet(out).select("visit_id", "user_id", "user_name", "user_sex",
                                         "user_age", "deferred")
    want = enrich_jobs.enriched_visits(spark, sf001)
    assert got.count() == visits.count()
    assert multiset(got.toPandas()) == multiset(want.toPandas())


class Kept:
    """State of one key, held in memory."""

    def __init__(self):
        self.rows = []

    def get(self):
        return self.rows

    def appendList(self, rows):
        self.rows = self.rows + rows

    put = lambda self, rows: setattr(self, "rows", list(rows))
    clear = lambda self: setattr(self, "rows", [])


def test_one_state_key_answers_many_users():
    # Made-up users: each has a version at 10 times its number, a visit then and one 7 s before.
    users = range(1000, 1050)
    lookup, timers, settled = DeferredLookup(), [], SimpleNamespace(get=lambda: None, clear=lambda: None, update=lambda v: None)
    lookup.init(SimpleNamespace(getListState=lambda *_: Kept(), getValueState=lambda *_: settled, registerTimer=timers.append))
    changes = pd.DataFrame([(0, f"u{u}", u * 10, u, "f", u) for u in users],
                           columns=["kind", "user_id", "changed_ms", "change_id", "user_sex", "user_age"])
    visits = pd.DataFrame([(1, f"u{u}", u * 10 - early, u * 10 - early, "n") for u in users for early in (0, 7000)],
                          columns=["kind", "user_id", "ts_ms", "visit_id", "user_name"])
    list(lookup.handleInputRows((3,), iter([pd.concat([changes, visits])]), None))
    assert timers == [3000]
    clock = SimpleNamespace(getCurrentWatermarkInMs=lambda: 100_000)
    found = pd.concat(lookup.handleExpiredTimer((3,), clock, None))
    got = {(r.user_id, r.visit_id, r.user_age, r.deferred, r.matched) for r in found.itertuples()}
    assert got == ({(f"u{u}", u * 10, u, False, True) for u in users}
                   | {(f"u{u}", u * 10 - 7000, 0, True, False) for u in users})
    assert lookup.pending.get() == [] and len(lookup.versions.get()) == len(users)


def test_waiting_facts_share_state_entries():
    """Made-up visits without a version: many wait in one entry, and the early ones leave it."""
    states, timers, settled = [], [], SimpleNamespace(get=lambda: None, clear=lambda: None, update=lambda v: None)
    lookup = DeferredLookup()
    lookup.init(SimpleNamespace(getListState=lambda *_: states.append(Kept()) or states[-1],
                                getValueState=lambda *_: settled, registerTimer=timers.append))
    visits = pd.DataFrame([(1, f"é{i}", i * 100, i, None) for i in range(200)],
                          columns=["kind", "user_id", "ts_ms", "visit_id", "user_name"])
    unused = {"changed_ms": None, "change_id": None, "user_sex": None, "user_age": None}
    list(lookup.handleInputRows((3,), iter([visits.assign(**unused)]), None))
    assert len(lookup.pending.get()) == 1
    found = []
    for watermark in (10_000, 100_000):
        clock = SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark)
        found.append([(r.visit_id, r.user_id, r.user_name) for r in pd.concat(lookup.handleExpiredTimer((3,), clock, None)).itertuples()])
    assert found == [[(i, f"é{i}", None) for i in range(51)], [(i, f"é{i}", None) for i in range(51, 200)]]
    assert lookup.pending.get() == []
