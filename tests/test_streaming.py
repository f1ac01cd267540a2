"""Streaming jobs: final results equal the batch answers, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tabwise.plans import pages
from tabwise.plans.pages import topic_pages
from tabwise.streaming import calls as cs
from tabwise.streaming import page_views as pv
from tabwise.streaming import streaming_sql as sql
from tests.oracle import assert_same, duckdb_rows


def _arrivals(data_dir: str, table: str, order: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files in arrival order, with increasing modification times."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(order)
    step = -(-rows.num_rows // parts)
    folder = tempfile.mkdtemp(prefix=f"tabwise-{table}-")
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(rows.slice(i * step, step), path)
        paths.append(path)
    return paths


def _release(paths: list[str], source: str) -> None:
    """Move prepared files into the watched folder, one second apart."""
    base = 1_700_000_000 + len(os.listdir(source)) * 10
    for i, p in enumerate(paths):
        target = os.path.join(source, os.path.basename(p))
        os.replace(p, target)
        os.utime(target, (base + i, base + i))


def _staged(data_dir, table, order, parts=4, backwards=False):
    paths = _arrivals(data_dir, table, order, parts)[:: -1 if backwards else 1]
    source = tempfile.mkdtemp(prefix="tabwise-source-")
    return source, paths


def _out() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tabwise-stream-"), "out")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ingest_survives_restart(spark, request, folder):
    d = request.getfixturevalue(folder)
    source, paths = _staged(d, "page_views", "loaded_at")
    out = _out()
    schema = spark.read.parquet(f"{d}/page_views.parquet").schema
    _release(paths[:2], source)
    pv.ingest_page_views(spark, source, out, files_per_batch=1)
    _release(paths[2:], source)
    pv.ingest_page_views(spark, source, out, files_per_batch=1)
    good = pv.read_ingested(spark, out, schema)
    bad = pv.read_ingested(spark, out, schema, "quarantine")
    assert all(x.startswith("hour=") for x in os.listdir(f"{out}/log/part=good"))
    assert_same(good, d, sql.GOOD_LOG_ROWS_SQL)
    both = Counter(tuple(r) for r in good.collect()) + Counter(tuple(r) for r in bad.collect())
    _, src = duckdb_rows(d, "SELECT site, url, views, size, hour, loaded_at FROM page_views")
    assert both == Counter(src)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_topic_totals_survive_restart(spark, request, folder):
    d = request.getfixturevalue(folder)
    source, paths = _staged(d, "page_views", "loaded_at")
    out = _out()
    names = topic_pages(spark, d)
    _release(paths[:3], source)
    pv.stream_topic_totals(spark, source, names, out, files_per_batch=1)
    _release(paths[3:], source)
    pv.stream_topic_totals(spark, source, names, out, files_per_batch=1)
    assert pv.read_topic_totals(spark, out).collect() == pages.page_views_by_language(spark, d).collect()


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hourly_totals_survive_restart(spark, request, folder, backwards):
    d = request.getfixturevalue(folder)
    source, paths = _staged(d, "page_views", "loaded_at", backwards=backwards)
    out = _out()
    _release(paths[:2], source)
    pv.stream_hourly_site_totals(spark, source, out, files_per_batch=1)
    _release(paths[2:], source)
    pv.stream_hourly_site_totals(spark, source, out, files_per_batch=1)
    assert_same(pv.hourly_site_totals(spark, out), d, sql.ON_TIME_HOURLY_SITE_TOTALS_SQL)
    late = spark.read.parquet(f"{out}/late").count()
    _, n_late = duckdb_rows(d, "SELECT COUNT(*) FROM page_views WHERE loaded_at > hour + INTERVAL 25 HOUR")
    assert late == n_late[0][0]
    if not backwards:
        closed = sorted(map(tuple, pv.closed_hours(spark, out).collect()))
        _, latest = duckdb_rows(d, "SELECT max(loaded_at) FROM page_views")
        day = dt.timedelta(hours=25)
        assert closed == sorted(tuple(r) for r in pv.hourly_site_totals(spark, out).collect()
                                if r.hour + day < latest[0][0]) and closed


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_call_ingest_survives_restart(spark, request, folder, backwards):
    d = request.getfixturevalue(folder)
    source, paths = _staged(d, "call_log", "logged_at", backwards=backwards)
    out = _out()
    known = cs.known_contacts(spark, d)
    schema = spark.read.parquet(f"{d}/call_log.parquet").schema
    _release(paths[:2], source)
    cs.ingest_calls(spark, source, known, out, files_per_batch=1)
    _release(paths[2:], source)
    cs.ingest_calls(spark, source, known, out, files_per_batch=1)
    assert_same(cs.read_calls(spark, out, schema), d, sql.CLEAN_CALLS_SQL)


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_daily_calls_survive_restart(spark, request, folder, backwards):
    d = request.getfixturevalue(folder)
    source, paths = _staged(d, "call_log", "logged_at", backwards=backwards)
    out = _out()
    _release(paths[:2], source)
    cs.stream_daily_calls(spark, source, out, files_per_batch=1)
    _release(paths[2:], source)
    cs.stream_daily_calls(spark, source, out, files_per_batch=1)
    schema = spark.read.parquet(f"{d}/call_log.parquet").schema
    assert_same(cs.daily_calls(spark, out, schema), d, sql.ON_TIME_DAILY_CALLS_SQL)
    late = spark.read.parquet(f"{out}/late").count()
    _, n_late = duckdb_rows(d, "SELECT COUNT(*) FROM call_log "
                               "WHERE logged_at > CAST(CAST(call_ts AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY")
    assert late == n_late[0][0]
