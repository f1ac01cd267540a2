"""The rows that each stage of the corpus pipeline keeps.  All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, score string, predicted int"


def sentence(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, sentence(5000, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(stage, spark, rows, folder) -> dict:
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, folder)
    assert found.schema.names == docs.schema.names
    assert stage(spark, docs.limit(0), folder).count() == 0
    return {r.doc_id: r for r in found.collect()}


def test_toxic_documents_go(spark, folder):
    rows = [(i, sentence(i) + (" vile nasty rotten" if i < 40 else ""), "own", 5) for i in range(80)]
    rows += [(100, sentence(100) + " vile nasty rotten", "own", 1), (101, sentence(101), "own", 1), (102, None, "own", None)]
    found = kept(pipeline.drop_toxic, spark, rows, folder)
    assert sorted(found) == [*range(40, 80), 101, 102]
    assert {r.score for r in found.values()} == {"own"} and found[50].predicted == 5


def test_one_copy_stays(spark, folder):
    text = sentence(1, 200)
    rows = [(5, text, "", 1), (3, text + " end", "", 1), (9, sentence(2), "", 1), (10, None, "", 1), (11, "", "", 1)]
    assert sorted(kept(pipeline.keep_one_copy, spark, rows, folder)) == [3, 9, 10, 11]


def test_repeats_are_cut(spark, folder):
    shared, own = sentence(3, 80), [sentence(20, 50), sentence(21, 50)]
    found = kept(pipeline.cut_repeats, spark, [(1, own[0] + shared, "", 1), (2, own[1] + shared, "", 1), (3, None, "", 1)], folder)
    assert found[1].text == own[0] + shared and found[2].text == own[1] and sorted(found) == [1, 2, 3]


def test_leaks_go(spark, folder):
    rows = [(1, f"{sentence(30)} {sentence(5000, 40)} {sentence(31)}", "", 1), (2, sentence(32), "", 1), (3, None, "", 1)]
    assert sorted(kept(pipeline.drop_leaks, spark, rows, folder)) == [2, 3]
