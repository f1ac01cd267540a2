"""Whitened embeddings, fill-in-the-middle texts and shards against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwise.llm import jobs
from tabwise.llm.contour import counts_above, leading_eigenvectors
from tabwise.llm.infill import RankIndex, rearranged, restored, unit_starts
from tabwise.llm.shards import balanced_shards, write_shards
from tabwise.llm.whitening import fit_whitening, on_grid, whitened
from tabwise.runtime import fresh_folder


@pytest.mark.parametrize("kind", ["spread", "equal", "flat", "small gaps", "large"])
def test_leading_eigenvectors(kind):
    rng = np.random.default_rng(5)
    values = {
        "spread": np.geomspace(1e6, 1e-3, 40), "equal": np.full(24, 7.0), "flat": np.r_[np.full(3, 2.0), np.zeros(20)],
        "small gaps": 5 + np.arange(30) * 1e-9, "large": np.linspace(1e30, 2e30, 20),
    }[kind]
    turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    found, vectors = leading_eigenvectors(matrix, 16)
    right = np.sort(values[values > 0])[::-1][:16]
    assert np.allclose(found, right, rtol=1e-9 if kind != "spread" else 1e-6)
    assert abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.linalg.norm(matrix @ vectors - vectors * found, 2) < 1e-13 * len(values) * values.max()


def test_counts_above_equal_the_spectrum():
    a = np.random.default_rng(1).standard_normal((30, 30))
    shifts = np.linspace(-12, 12, 50)
    assert (counts_above(a + a.T, shifts) == [(np.linalg.eigvalsh(a + a.T) > x).sum() for x in shifts]).all()


def check_whitened(rows, table):
    grids = {r.vec_id: [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in r.embedding] for r in table if usable(r)}
    fit = np.array(sorted({*map(tuple, grids.values())}), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit - sums / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 16 * sum(map(usable, table))
    for r in rows:
        x, e, v = np.array(grids[r.vec_id], object), values[-r.component], vectors[:, -r.component]
        assert (r.n, r.deviation) == (n, ((n * x - sums) ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs(float((x - sums / n).astype(float) @ v)) / e**0.5, abs=1e-6)
        assert r.explained == pytest.approx(e / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def usable(row) -> bool:
    return row.embedding is not None and all(c is not None and np.isfinite(c) for c in row.embedding)


def test_whitened_embeddings(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        check_whitened(jobs.whitened_embeddings(spark, folder).collect(), table)


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, whitened string"
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 1.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("-inf"), 1.0]), (7, [1.0]), (8, []), (9, [1e30, 0.5])]
    table = on_grid(spark.createDataFrame([(*r, "x") for r in rows], schema))
    assert sorted(r.vec_id or 0 for r in table.collect()) == [0, 1, 1, 7, 8, 9]
    model = fit_whitening(table)
    found = {r.vec_id: r for r in whitened(table, model).collect()}
    assert model.n == 3 and found[7].whitened is None and found[8].deviation is None and found[9].deviation is None
    assert len(found[1].whitened) == 1 and model.identity_error < 1e-6  # one entry outweighs all others
    for none in (table.limit(0), table.where("vec_id = 1")):
        lone = fit_whitening(none)
        assert len(lone.eigenvalues) == 0
        assert all(not r.whitened for r in whitened(none, lone).collect())


def test_index_gives_every_position_back():
    rng = np.random.default_rng(3)
    for steps in (rng.integers(1, 4, 50_000), np.r_[np.ones(3000, int), [10**7], np.full(3000, 90)], np.zeros(0, int), [5]):
        positions = np.r_[0, np.cumsum(steps)].astype(np.int64)
        index = RankIndex.fit(positions)
        assert [index.position(k) for k in range(len(positions))] == positions.tolist()
    assert len(RankIndex.fit(np.arange(10**6)).firsts) == 1


ODD_TEXTS = [None, "", "a", "two words", "é🎉x\n\nAB", "a<P>b", "<<S", "<S<", "a" * 5000, "x1" * 5000]


def test_infilling_equals_a_plain_version(spark, small_dir):
    odd = spark.createDataFrame([(10_000_000 + i, x) for i, x in enumerate(ODD_TEXTS * 30)], "doc_id long, text string")
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").union(odd)
    found = {r.doc_id: r for r in rearranged(table).withColumn("back", restored()).collect()}
    forms = set()
    for doc_id, text in table.collect():
        text, r = text or "", found[doc_id]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        parts = ["".join(x) for x in (units[:a], units[a:b], units[b:])]
        assert r.n_units == len(units) == len(unit_starts(text)) - 1 and r.back == text
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
        else:
            first = h[3] % 100 < 20
            right = f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}" if first else f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"
            assert (r.form, r.output) == ("spm" if first else "psm", right)
            assert (r.prefix_chars, r.middle_chars) == (len(parts[0]), len(parts[1]))
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_infilling_of_odd_rows(spark):
    schema = "doc_id long, text string, output int, seed int"
    table = spark.createDataFrame([(None, "ab cd", 1, 1), (7, "ab cd", 1, 1), (7, "ab cd", 1, 1)], schema)
    rows = rearranged(table, seeds=(1, 2)).select("doc_id", "seed", "output", restored().alias("back")).collect()
    assert len(rows) == 6 and len(set(rows)) == 4 and {r.back for r in rows} == {"ab cd"}
    assert rearranged(table.limit(0)).count() == 0


def test_infilling_and_shard_digests(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for r in jobs.infilling_examples(spark, odd_dir).collect():
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    rows = jobs.document_shards(spark, odd_dir).collect()
    assert {r.doc_id: r.size for r in rows} == {k: len(x.encode()) + 8 for k, x in texts.items()}
    totals = [sum(r.size for r in rows if r.shard == k) for k in range(24)]
    assert max(totals) - min(totals) <= 2 * max(r.size for r in rows)


@pytest.mark.parametrize("shards", [1, 3, 24, 500])
def test_shards_follow_running_sums(spark, shards):
    rng = np.random.default_rng(shards)
    rows = [(int(i), "é" * int(n), 0) for i, n in zip(rng.permutation(300), rng.geometric(0.02, 300), strict=True)]
    rows += [(1000, None, 0), (1001, "", 0), (1002, "x" * 9000, 0)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5), shards).collect()
    total, before, next_slot = sum(len((r[1] or "").encode()) + 8 for r in rows), 0, dict.fromkeys(range(shards), 0)
    places = {r.doc_id: (r.shard, r.slot) for r in found}
    assert len(found) == len(rows)
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        size = len((text or "").encode()) + 8
        shard = min(shards - 1, (2 * before + size) * shards // (2 * total))
        assert places[doc_id] == (shard, next_slot[shard])
        before, next_slot[shard] = before + size, next_slot[shard] + 1


def test_shards_of_repeated_rows(spark):
    copies = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same").alias("text"), F.lit(1).alias("size"))
    found = balanced_shards(copies, 7).groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last"))
    rows = found.collect()
    assert len(rows) == 7 and all(r.n == r.slots == r["last"] + 1 and 570 <= r.n <= 573 for r in rows)
    assert balanced_shards(copies.limit(0), 7).count() == 0


def test_written_shards_hold_all_rows(spark, small_dir):
    table, folder = spark.read.parquet(f"{small_dir}/documents.parquet"), fresh_folder(spark, "test-shards")
    write_shards(table, folder, 5)
    back = spark.read.parquet(folder)
    assert back.select(*table.columns).exceptAll(table).count() == 0 and back.count() == table.count()
    assert back.groupBy("shard").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).orderBy("a").collect()[0]["shard"] == 0
