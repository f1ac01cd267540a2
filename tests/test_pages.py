"""Page-view questions against independent DuckDB statements and brute force."""

from __future__ import annotations

from collections import Counter
from urllib.parse import unquote_to_bytes

import pytest
from tabwise.plans import pages
from tabwise.plans import pages_sql as sql
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (pages.page_views_by_language, sql.TOTAL_VIEWS_BY_LANGUAGE_SQL, True),
    (pages.page_views_by_language_sql, sql.TOTAL_VIEWS_BY_LANGUAGE_SQL, True),
    (pages.page_views_by_language_views, sql.VIEWS_BY_LANGUAGE_AND_HOURLY_COUNT_SQL, True),
    (pages.topic_views_by_language_day, sql.DAILY_TOPIC_VIEWS_SQL, False),
    (pages.page_views_cogroup, sql.VIEWS_AND_NAMES_PER_PAGE_SQL, False),
    (pages.page_hourly_views, sql.HOURS_AND_VIEWS_PER_PAGE_SQL, False),
    (pages.page_views_totals, sql.LOG_TOTALS_SQL, False),
    (pages.top_pages, sql.TEN_MOST_VIEWED_PAGES_SQL, True),
    (pages.rising_pages_by_day, sql.TEN_FASTEST_RISING_PAGES_SQL, False),
    (pages.late_page_views_by_site, sql.LATE_ROWS_BY_SITE_SQL, False),
]


@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_page_jobs_match_sql(spark, request, folder, job, statement, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, statement, ordered=ordered)


def test_sql_form_equals_dataframe_form(spark, mid_dir):
    a = pages.page_views_by_language(spark, mid_dir).collect()
    b = pages.page_views_by_language_sql(spark, mid_dir).collect()
    assert a == b and len(a) > 0


def _decoded(title: str) -> str:
    title = title.split("#")[0]
    try:
        return unquote_to_bytes(title).decode()
    except UnicodeDecodeError:
        return title


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_decoded_titles_match_more_views(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, names = duckdb_rows(data_dir, "SELECT DISTINCT site, url, language, pagename FROM page_names")
    _, logs = duckdb_rows(data_dir, "SELECT site, url, views FROM page_views")
    exact, total = Counter(), Counter()
    titles = {(site, _decoded(url), language, page) for site, url, language, page in names if url is not None}
    for site, url, views in logs:
        for other, title, language, page in titles if url is not None else ():
            if site == other and _decoded(url) == title:
                total[language, page] += views or 0
                exact[language, page] += (views or 0) * ((site, url, language, page) in names)
    got = pages.page_views_by_language_decoded(spark, data_dir).collect()
    assert {(r.language, r.pagename): (r.total_views, r.exact_views, r.missed_views) for r in got} == {
        k: (n, exact[k], n - exact[k]) for k, n in total.items()}


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_title_distance_counts_code_points(spark, small_dir):
    rows = pages.page_title_distance(spark, small_dir).collect()
    _, names = duckdb_rows(small_dir, "SELECT DISTINCT site, url, pagename FROM page_names")
    assert len(rows) == len(names)
    for r in rows:
        assert r.distance == _levenshtein(r.pagename, r.url)


def test_approx_distinct_urls_within_bounds(spark, mid_dir):
    got = {r.site: (r.distinct_urls, r.rows) for r in pages.approx_distinct_urls_by_site(spark, mid_dir).collect()}
    _, exact = duckdb_rows(mid_dir, "SELECT site, COUNT(DISTINCT url), COUNT(*) FROM page_views GROUP BY site")
    assert len(got) == len(exact)
    for site, n, rows in exact:
        est, r = got[site]
        assert r == rows
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n)


def test_broadcast_join_and_pushdown(spark, small_dir):
    plan = pages.page_views_by_language(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
