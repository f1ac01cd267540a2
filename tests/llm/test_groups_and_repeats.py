"""Near copies and repeated passages against brute force, on made-up texts with copies and edits."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tabwise.llm import near_copies as near_copies_module
from tabwise.llm.components import components
from tabwise.llm.near_copies import near_copies
from tabwise.llm.repeats import repeated_bytes, without_repeats

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdéf", k=pick.randint(1, 6))) for _ in range(300)]
    origins = [pick.choices(words, k=k) for k in (3, 4, 5, 6, 30, 60, 90, 200)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (3, "ab" * 300), (4, "x" * 250), (5, "x" * 99)]
    for i in range(6, 250):
        copy = list(pick.choice(origins))
        for _ in range(pick.choice([0, 0, 1, 2, 5])):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        rows.append((i, " ".join(copy).upper() if pick.random() < 0.2 else " ".join(copy)))
    return rows


def test_near_copies_equal_all_pairs(spark, texts):
    sets = {}
    for doc, text in texts:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if label[b] < label[a] and x and 100 * len(x & y) >= 80 * len(x | y):
                    label[a], changed = label[b], True
    found = near_copies(spark.createDataFrame(texts, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), label[d]) for d in sets}


def test_near_copies_of_large_blocks_equal_all_pairs(spark, texts, monkeypatch):
    documents = spark.createDataFrame(texts, SCHEMA)
    whole = sorted(near_copies(documents).collect())
    monkeypatch.setattr(near_copies_module, "PART_MEMBERS", 7)
    monkeypatch.setattr(near_copies_module, "HUBS", 2, raising=False)
    assert sorted(near_copies(documents).collect()) == whole


def test_many_copies_of_one_text_are_compared_with_few(spark, tmp_path, monkeypatch):
    # made-up copies of one text, each with one word of its own
    words = [f"w{i}" for i in range(200)]
    copies = [(i, " ".join([*words[: i % 190], f"own{i}", *words[i % 190 + 1 :]])) for i in range(240)]
    log, verify = tmp_path / "compared", near_copies_module._verify

    def counted(table):
        with open(log, "a") as file:
            file.write(f"{table.num_rows}\n")
        return verify(table)

    monkeypatch.setattr(near_copies_module, "_verify", counted)
    monkeypatch.setattr(near_copies_module, "PART_MEMBERS", 16)
    monkeypatch.setattr(near_copies_module, "HUBS", 4, raising=False)
    found = near_copies(spark.createDataFrame(copies, SCHEMA)).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(map(int, log.read_text().split())) <= 2 * len(copies)


def test_repeated_bytes_equal_a_search_of_all_strings(spark, texts):
    seen, expected = set(), {}
    for doc, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        runs = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        expected[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    found = repeated_bytes(spark.createDataFrame(texts, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_rows_and_other_columns_stay_when_repeats_are_cut(spark):
    passage = " ".join(str(i * 7919) for i in range(30))
    rows = [(1, passage, "a", 1), (2, "new " + passage, "b", 2), (2, "new " + passage, "b", 2), (None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, id string, start int")
    found = without_repeats(table)
    assert found.columns == table.columns
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(
        map(str, [(1, passage, "a", 1), (2, "new ", "b", 2), (2, "new ", "b", 2), (None, None, None, None)])
    )


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_copies(empty).count() == repeated_bytes(empty).count() == 0
    rows = near_copies(spark.createDataFrame([(None, "a b"), (7, "a b"), (8, "A  b")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (7, 7), (8, 7)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}
