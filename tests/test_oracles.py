"""Every job that plain SQL can state, compared with its SQL in DuckDB at sf0.01."""

import pytest

from clickflow.plans import enrich_jobs as ej
from clickflow.plans import event_jobs as evj
from clickflow.plans import page_windows as pw
from clickflow.plans import running_jobs as rj
from clickflow.plans import topic_jobs as tj
from clickflow.plans import visitor_jobs as vj
from clickflow.plans import word_jobs as wj
from clickflow.streaming import jobs as sj
from conftest import multiset

CASES = [
    (pw.hourly_top_urls, pw.HOURLY_TOP_URLS_SQL),
    (pw.ten_second_top_urls, pw.TEN_SECOND_TOP_URLS_SQL),
    (pw.sliding_url_counts, pw.SLIDING_URL_COUNTS_SQL),
    (pw.event_times, pw.EVENT_TIMES_SQL),
    (pw.dropped_late_pairs, pw.DROPPED_LATE_PAIRS_SQL),
    (pw.on_time_top_urls, pw.ON_TIME_TOP_URLS_SQL),
    (pw.top_url_reports, pw.TOP_URL_REPORTS_SQL),
    (pw.url_count_lines, pw.URL_COUNT_LINES_SQL),
    (tj.page_view_records, tj.PAGE_VIEW_RECORDS_SQL),
    (tj.topic_clicks, tj.TOPIC_CLICKS_SQL),
    (tj.topic_hourly_top_urls, tj.TOPIC_HOURLY_TOP_URLS_SQL),
    (rj.user_click_counts, rj.USER_CLICK_COUNTS_SQL),
    (rj.url_view_counts, rj.URL_VIEW_COUNTS_SQL),
    (rj.top_user_count_so_far, rj.TOP_USER_COUNT_SO_FAR_SQL),
    (rj.user_click_totals, rj.USER_CLICK_TOTALS_SQL),
    (rj.url_view_totals, rj.URL_VIEW_TOTALS_SQL),
    (rj.pair_running_sum, rj.PAIR_RUNNING_SUM_SQL),
    (rj.pair_running_max, rj.PAIR_RUNNING_MAX_SQL),
    (rj.pair_running_min, rj.PAIR_RUNNING_MIN_SQL),
    (rj.pair_running_min_by, rj.PAIR_RUNNING_MIN_BY_SQL),
    (rj.pair_running_max_by, rj.PAIR_RUNNING_MAX_BY_SQL),
    (wj.line_tokens, wj.LINE_TOKENS_SQL),
    (wj.word_totals, wj.WORD_TOTALS_SQL),
    (wj.running_word_counts, wj.RUNNING_WORD_COUNTS_SQL),
    (wj.word_count_sequence, wj.WORD_COUNT_SEQUENCE_SQL),
    (wj.arrival_window_word_counts, wj.ARRIVAL_WINDOW_WORD_COUNTS_SQL),
    (ej.latest_profiles, ej.LATEST_PROFILES_SQL),
    (ej.visits_with_latest_profile, ej.VISITS_WITH_LATEST_PROFILE_SQL),
    (ej.visits_as_of, ej.VISITS_AS_OF_SQL),
    (ej.deferred_visits, ej.DEFERRED_VISITS_SQL),
    (ej.enriched_visits, ej.ENRICHED_VISITS_SQL),
    (ej.user_table_snapshot, ej.USER_TABLE_SNAPSHOT_SQL),
    (ej.visits_with_user_table, ej.VISITS_WITH_USER_TABLE_SQL),
    (ej.upserted_profiles, ej.UPSERTED_PROFILES_SQL),
    (evj.event_lines, evj.EVENT_LINES_SQL),
    (evj.user_rule_items, evj.USER_RULE_ITEMS_SQL),
    (evj.event_time_with_lifecycle, evj.EVENT_TIME_WITH_LIFECYCLE_SQL),
    (evj.even_odd_layout, evj.EVEN_ODD_LAYOUT_SQL),
    (evj.views_per_page_kind, evj.VIEWS_PER_PAGE_KIND_SQL),
    (vj.cleaned_page_views, vj.CLEANED_PAGE_VIEWS_SQL),
    (vj.user_sessions, vj.USER_SESSIONS_SQL),
    (vj.page_transitions, vj.PAGE_TRANSITIONS_SQL),
    (vj.purchase_funnel, vj.PURCHASE_FUNNEL_SQL),
    (vj.hourly_visitors, vj.HOURLY_VISITORS_SQL),
    (vj.url_audience, vj.URL_AUDIENCE_SQL),
    (vj.folded_user_clicks, vj.FOLDED_USER_CLICKS_SQL),
    (ej.profile_history, ej.PROFILE_HISTORY_SQL),
    (ej.user_table_changes, ej.USER_TABLE_CHANGES_SQL),
    (sj.stream_user_click_counts, rj.USER_CLICK_COUNTS_SQL),
    (sj.stream_latest_profiles, ej.LATEST_PROFILES_SQL),
    (sj.on_time_url_reports, pw.ON_TIME_HOURLY_REPORTS_SQL),
    (sj.late_view_corrections, sj.LATE_VIEW_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf001, job, sql):
    got = job(spark, sf001).toPandas()
    want = duck.sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert multiset(got) == multiset(want)


SPLIT_CASES = [
    (rj.user_click_counts, rj.USER_CLICK_COUNTS_SQL, 997),
    (rj.top_user_count_so_far, rj.TOP_USER_COUNT_SO_FAR_SQL, 700),
    (rj.pair_running_max_by, rj.PAIR_RUNNING_MAX_BY_SQL, 300),
    (rj.pair_running_min_by, rj.PAIR_RUNNING_MIN_BY_SQL, 300),
    (rj.pair_running_sum, rj.PAIR_RUNNING_SUM_SQL, 300),
    (wj.running_word_counts, wj.RUNNING_WORD_COUNTS_SQL, 2000),
    (ej.enriched_visits, ej.ENRICHED_VISITS_SQL, 250),
    (ej.deferred_visits, ej.DEFERRED_VISITS_SQL, 300),
    (ej.profile_history, ej.PROFILE_HISTORY_SQL, 200),
    (vj.page_transitions, vj.PAGE_TRANSITIONS_SQL, 900),
]


@pytest.mark.parametrize("job,sql,bucket_rows", SPLIT_CASES,
                         ids=[c[0].__name__ for c in SPLIT_CASES])
def test_split_into_many_buckets_matches_sql(spark, duck, sf001, job, sql, bucket_rows):
    """Hot keys split over many ranges of the order column give the same rows."""
    got = job(spark, sf001, bucket_rows=bucket_rows).toPandas()
    assert multiset(got) == multiset(duck.sql(sql).df())
