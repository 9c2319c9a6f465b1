"""Physical plans of the built-in paths, and independence from the shuffle width."""

import pytest

from clickflow.plans import enrich_jobs as ej
from clickflow.plans import event_jobs as evj
from clickflow.plans import page_windows as pw
from clickflow.plans import running_jobs as rj
from clickflow.plans import topic_jobs as tj
from clickflow.plans import word_jobs as wj
from conftest import multiset

BUILT_IN = [pw.hourly_top_urls, pw.sliding_url_counts, pw.on_time_top_urls, pw.event_times,
            rj.user_click_counts, rj.top_user_count_so_far, rj.pair_running_max_by,
            wj.word_totals, wj.running_word_counts, ej.enriched_visits,
            ej.visits_with_latest_profile, evj.event_lines, tj.topic_clicks,
            tj.topic_hourly_top_urls]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BUILT_IN, ids=[j.__name__ for j in BUILT_IN])
def test_built_in_paths_run_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("Python", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_flagship_scans_two_columns_and_limits_before_the_shuffle(spark, sf001):
    df = pw.hourly_top_urls(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scans = [ln for ln in formatted.splitlines() if ln.startswith("ReadSchema")]
    assert scans == ["ReadSchema: struct<url:string,ts_ms:bigint>"]
    assert "PushedFilters: [IsNotNull(ts_ms)]" in formatted


def test_lookup_is_broadcast_only_under_its_bound(spark, sf001):
    bounded = ej.visits_with_latest_profile(spark, sf001)
    assert "strategy=broadcast" in bounded._jdf.queryExecution().analyzed().toString()
    assert "BroadcastHashJoin" in _plan(bounded)
    capped = ej.visits_with_latest_profile(spark, sf001, max_broadcast_rows=10)
    assert "strategy=broadcast" not in capped._jdf.queryExecution().analyzed().toString()
    assert multiset(capped.toPandas()) == multiset(bounded.toPandas())


@pytest.mark.parametrize("job", [pw.on_time_top_urls, rj.top_user_count_so_far,
                                 ej.deferred_visits, wj.word_totals],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_shuffle_width(spark, sf001, job):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        narrow = multiset(job(spark, sf001).toPandas())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        wide = multiset(job(spark, sf001).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert narrow == wide
