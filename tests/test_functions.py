"""Property tests of the column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import calendar
import datetime as dt
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tabwise.plans.passengers import name_words

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def birthday_rule(born: dt.date, as_of: dt.date) -> int:
    """Completed years: the age rises on each birthday; 29 February counts on 28 February."""
    month, day = born.month, born.day
    if (month, day) == (2, 29) and not calendar.isleap(as_of.year):
        day = 28
    return as_of.year - born.year - (1 if (as_of.month, as_of.day) < (month, day) else 0)


dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2099, 12, 31))


def iso_rule(text: str | None) -> dt.date | None:
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


date_texts = st.one_of(
    st.none(),
    dates.map(lambda d: d.isoformat()),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    dates.map(lambda d: f" {d.isoformat()}"),
    dates.map(lambda d: d.strftime("%d/%m/%Y")),
    st.text(alphabet="0123456789-/ ", max_size=12),
)


def int_rule(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]+", t):
        return None
    value = int(t)
    return value if value <= 2**31 - 1 else None


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


letters = "abcAB_%2éèłŁçΣσκ日本語 "


@SETTINGS
@given(st.lists(st.tuples(st.text(alphabet=letters, max_size=12), st.text(alphabet=letters, max_size=12)),
                min_size=1, max_size=60))
def test_levenshtein_counts_code_points(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.d for r in df.select(F.levenshtein("a", "b").alias("d")).collect()]
    assert got == [levenshtein(a, b) for a, b in pairs]


@SETTINGS
@given(st.lists(st.text(alphabet="abcXYZéÉłŁçöÖ .,'\"()-12", max_size=30), min_size=1, max_size=60))
def test_name_words(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.w for r in df.select(name_words(F.col("name")).alias("w")).collect()]
    assert got == [[w.lower() for w in regex.findall(r"\p{L}+", n)] for n in names]


def modes_rule(values: list[str | None]) -> tuple[str | None, int]:
    """Most frequent value other than NULL and 'unknown'; ties to the smallest; (None, 0) if none."""
    counts: dict[str, int] = {}
    for v in values:
        if v is not None and v != "unknown":
            counts[v] = counts.get(v, 0) + 1
    if not counts:
        return None, 0
    best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    return best[0], best[1]


category = st.sampled_from(["a", "b", "B", "a ", "é", "unknown", None])


@SETTINGS
@given(st.lists(st.tuples(category, category), min_size=1, max_size=40))
def test_column_modes_follow_the_rule(spark, rows):
    from tabwise.operators.stats import column_modes

    df = spark.createDataFrame(rows, "x string, y string")
    got = {r.column_name: (r.mode, r.n) for r in column_modes(df, ["x", "y"]).collect()}
    assert got == {"x": modes_rule([r[0] for r in rows]), "y": modes_rule([r[1] for r in rows])}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 4) | st.none()), max_size=60),
       st.lists(st.tuples(st.sampled_from(["k2", "k3", "k4"]), st.sampled_from(["x", "y", "Y"])), max_size=10))
def test_cogroup_lists_every_value(spark, left, right):
    from tabwise.operators.collect import cogroup

    lhs = spark.createDataFrame(left, "k string, v long")
    rhs = spark.createDataFrame(right, "k string, w string")
    got = {r.k: (r.vs, r.ws) for r in cogroup(lhs, rhs, ["k"], "v", "w", "vs", "ws").collect()}
    keys = {k for k, _ in left} | {k for k, _ in right}
    want = {k: (sorted(v for kk, v in left if kk == k and v is not None),
                sorted(w for kk, w in right if kk == k)) for k in keys}
    assert got == want
