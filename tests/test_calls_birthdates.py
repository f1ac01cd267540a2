"""Call-log and birth-date jobs against DuckDB statements and brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from tabwise.plans import calls
from tests.oracle import duckdb_rows


def test_agent_reach_within_bounds(spark, mid_dir):
    got = {r.agent: (r.calls, r.clients) for r in calls.approx_calls_per_agent(spark, mid_dir).collect()}
    _, exact = duckdb_rows(mid_dir, "SELECT agent, COUNT(DISTINCT call_id), COUNT(DISTINCT contact_id) "
                                    "FROM call_log GROUP BY agent")
    assert len(got) == len(exact)
    for agent, n_calls, n_clients in exact:
        c, est = got[agent]
        assert c == n_calls
        assert abs(est - n_clients) <= (2 if n_clients < 40 else 0.05 * n_clients)
