"""Quality, toxicity, likelihood, page texts and benchmark leaks."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tabwise.llm.leaks import GAP, LEAST_SCORE, MATCH, MISMATCH, align, leaked_items, without_leaks
from tabwise.llm.pages import labelled_pages, main_text, read_blocks, train
from tabwise.llm.quality import judged
from tabwise.llm.suffix_tree import Filter
from tabwise.llm.suffix_tree import scored as likelihood
from tabwise.llm.toxicity import ToxicityModel, _logistic, fit_on_labels, word_codes
from tabwise.llm.toxicity import scored as toxicity
from tabwise.runtime import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def test_quality_counts_equal_a_plain_count(spark, small_dir):
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a a a a a a"), (-4, "x\n\nx\n#|#")], "doc_id long, text string")
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").union(odd)
    found = {r.doc_id: r for r in judged(table).collect()}
    for row in table.collect():
        words, covered = re.findall(WORD, row.text or ""), set()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        for i, window in enumerate(windows):
            covered |= {i, i + 1, i + 2} if times[window] > 1 else set()
        lines = [x for x in (row.text or "").split("\n") if re.search(WORD, x)]
        r = found[row.doc_id]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", row.text or "")), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(covered)
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_quality_follows_labels(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = judged(spark.read.parquet(f"{mid_dir}/documents.parquet")).join(labels, "doc_id").where("not base_failed")
    assert rows.where((F.col("quality") == 1) == F.col("kept")).count() >= 0.97 * rows.count()


def test_toxic_texts_are_caught_in_every_language(spark, large_dir):
    documents = spark.read.parquet(f"{large_dir}/documents.parquet")
    labels = spark.read.parquet(f"{large_dir}/labels.parquet").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = fit_on_labels(documents, labels.where("not held_out"))
    rows = toxicity(documents, model).join(labels.where("held_out"), "doc_id").groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect()
    caught = {(r.lang, r.toxic): r.share for r in rows}
    assert len(caught) == 8
    assert all(share >= 0.75 if toxic else share <= 0.02 for (_, toxic), share in caught.items())


def test_toxicity_of_odd_rows(spark):
    """Texts and labels made up for the test; ``bad`` words mark the toxic ones."""
    rows = [(i, f"some plain words here {'vile nasty' if i % 4 == 0 else 'nice'} and there {i % 7}", "x") for i in range(200)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "word " * 400_000 + "vile nasty " * 30_000, "x"), (None, "vile nasty", "x")]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(0, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity(table, fit_on_labels(table, labels)).collect()}
    assert all(found[i].predicted == (i % 4 == 0) for i in range(200))
    assert found[None].predicted == found[902].predicted == 1 and found[900].score == found[901].score < 0.5
    assert toxicity(table.limit(0), ToxicityModel()).count() == 0
    for examples in (labels.limit(0), labels.where("toxic = 1")):
        assert {r.score for r in toxicity(table, fit_on_labels(table, examples)).collect()} == {_logistic(-1000.0)}


def test_codes_of_long_texts_equal_those_of_their_words():
    text = "Straße, naïve—word;other ".encode() * 60_000
    short, long = word_codes([text[: len(text) // 60_000], text])
    assert (np.tile(short, 60_000) == long).all() and len(short) == 3


def test_base_score_and_gain_on_unseen_texts(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumn("held_out", F.col("doc_id") % 7 == 2)
    rows = documents.select("doc_id", "text", "held_out").collect()
    tokens = {r.doc_id: [*re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")), "\n"] for r in rows}
    counts = Counter(w for r in rows if not r.held_out for w in tokens[r.doc_id])
    total, kinds = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in likelihood(documents).collect()}
    for row in rows:
        own, r = tokens[row.doc_id], found[row.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own), rel_tol=1e-9)
    held = [found[r.doc_id] for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def _plain_tree_scores(texts: dict[int, list[str]], trained: set[int]) -> dict[int, float]:
    """The tree's scores by its definition, with dictionaries."""
    counts = Counter(
        tuple(x[i : i + k]) for d, x in texts.items() if d in trained for k in range(1, 5) for i in range(len(x) - k + 1)
    )
    total, kinds = sum(n for x, n in counts.items() if len(x) == 1), sum(len(x) == 1 for x in counts)
    followers: dict[tuple, list] = {}
    for x, n in counts.items():
        if len(x) > 1 and n >= 5:
            followers.setdefault(x[:-1], []).append((x[-1], n))
    kept: dict[tuple, tuple[dict, float]] = {}

    def chance(context: tuple, word: str) -> float:
        if not context:
            return (counts[word,] - 0.5 if counts[word,] else 0.5 * kinds) / total
        if context not in kept:
            return chance(context[1:], word)
        own, rest = kept[context]
        return own[word] if word in own else rest * chance(context[1:], word)

    for context in sorted(followers, key=len):
        after, times = followers[context], counts[context]
        before = {w: chance(context[1:], w) for w, _ in after}
        if sum(n * math.log(n / times / before[w]) for w, n in after) >= 3 * len(after):
            own = {w: (n + 5 * before[w]) / (times + 5) for w, n in after}
            kept[context] = own, max(1 - sum(own.values()), 1e-9) / max(1 - sum(before.values()), 1e-9)
    return {d: sum(math.log10(chance(tuple(x[max(0, i - 3) : i]), w)) for i, w in enumerate(x)) for d, x in texts.items()}


def test_tree_scores_equal_a_plain_tree(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumn("held_out", F.col("doc_id") % 7 == 2)
    rows = documents.select("doc_id", "text", "held_out").collect()
    texts = {r.doc_id: [*re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")), "\n"] for r in rows}
    expected = _plain_tree_scores(texts, {r.doc_id for r in rows if not r.held_out})
    for row in likelihood(documents).collect():
        assert math.isclose(row.score, expected[row.doc_id], rel_tol=1e-6)


def test_rare_contexts_count_in_large_corpora(spark):
    # made-up texts: 300,000 different words around a phrase that occurs eight times
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(3000)) + " scarlet heron" * (i < 8), False) for i in range(100)]
    rows += [(1000, "scarlet heron", True), (1001, "heron scarlet", True)]
    found = {r.doc_id: r for r in likelihood(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert math.isclose(found[1000].base_score, found[1001].base_score)
    assert found[1000].score > found[1001].score + 2


def test_filter_lets_few_absent_sequences_through(spark):
    hashes = spark.range(3_000_000).select("id", F.xxhash64("id").alias("sequence"))
    present, absent = (hashes.where(x).select("sequence") for x in ("id < 2000000", "id >= 2000000"))
    held = Filter.of(present)
    assert held.may_hold(present.toArrow()["sequence"].to_numpy().view(np.uint64)).all()
    assert held.may_hold(absent.toArrow()["sequence"].to_numpy().view(np.uint64)).mean() < 0.005


def test_page_text_on_unseen_layouts(spark):
    model = train(labelled_pages(400))
    right = total = 0
    for html, labels in labelled_pages(150, seed=99):
        found = model.decode(read_blocks(html))
        right, total = right + sum(a == b for a, b in zip(found, labels, strict=True)), total + len(labels)
    assert right >= 0.98 * total
    # a made-up page
    page = "<html><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; b</h1><p>One\n two.<p>Three.</article><footer>c</footer>"
    rows = main_text(spark.createDataFrame([(1, "u", page), (2, "v", None)], "page_id long, url string, html string"), model)
    assert [tuple(r) for r in rows.collect()] == [(1, "u", "A & b One two. Three.", 21), (2, "v", "", 0)]


def test_leaks_are_found_with_edits(spark):
    # made-up items and copies of them
    item = " ".join(f"word{i * 7 % 31}x{i}" for i in range(30))
    words = item.split()
    edited = " ".join(w if i % 9 else "other" for i, w in enumerate(words)).upper()
    rows = [(1, f"before that {item} after"), (2, f"Some text. {edited}!"), (3, "nothing of it " * 20), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, "too short"), (7, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaked_items(documents, benchmark).collect()}
    assert set(found) == {(1, 9), (2, 9)}
    assert (found[1, 9].score, found[1, 9].first_word, found[1, 9].end_word) == (1.0, 2, 32)
    assert {r.doc_id for r in without_leaks(documents, benchmark).collect()} == {3, 4, 5}
    assert leaked_items(documents, benchmark.limit(0)).count() == 0


def plain_alignment(item: list, passage: list) -> float:
    """Smith-Waterman cell by cell."""
    table = [[0.0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            pair = table[i - 1][j - 1] + (MATCH if a == b else MISMATCH)
            table[i][j] = max(0, pair, table[i - 1][j] + GAP, table[i][j - 1] + GAP)
    return max(map(max, table)) / len(item)


def test_alignment_equals_a_plain_one():
    random = np.random.default_rng(5)
    for _ in range(300):
        item, passage = random.integers(0, 4, random.integers(1, 12)), random.integers(0, 4, random.integers(0, 25))
        assert align(item, passage)[0] == plain_alignment(item.tolist(), passage.tolist())


def test_leaks_equal_an_alignment_of_everything(spark):
    """Made-up items, some of common words only, and edited copies of them among common words."""
    random = np.random.default_rng(6)
    common = ["the", "of", "and", "in", "to", "is"]
    rare = [f"term{i}" for i in range(400)]
    items = [random.choice(rare if k % 3 else common, random.integers(12, 40)).tolist() for k in range(24)]
    rows = []
    for doc in range(120):
        copy = list(items[doc % 24])
        for _ in range(doc // 24 * 2):  # no edits at first, then up to eight
            at = int(random.integers(len(copy)))
            copy[at : at + 1] = [[], ["changed"], [copy[at], "added"]][int(random.integers(3))]
        around = random.choice(["some", "plain", "words", "stand", "here"], 30).tolist()
        rows.append((doc, " ".join(around[:15] + copy + around[15:])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    expected = {}
    for doc, text in rows:
        words = text.split()
        grams = {tuple(words[i : i + 4]) for i in range(len(words))}
        for k, item in enumerate(items):
            if any(tuple(item[i : i + 4]) in grams for i in range(len(item) - 3)):
                score = plain_alignment(item, words)
                if score >= LEAST_SCORE:
                    expected[doc, k] = score
    found = {(r.doc_id, r.item_id): r.score for r in leaked_items(documents, benchmark).collect()}
    assert len(expected) > 90 and found == expected
    # the same documents within a corpus a thousand times as large
    more = spark.range(1000, 41_000).selectExpr("id doc_id", "repeat('the of and in to is other text ', 15) text")
    again = {(r.doc_id, r.item_id): r.score for r in leaked_items(documents.union(more), benchmark).where("doc_id < 1000").collect()}
    assert again == expected


def test_short_items_are_found_alone(spark):
    rows = [(1, "What is it?"), (2, "what is it"), (3, "Say what is it now"), (4, "what is"), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is it?"), (2, ""), (3, "?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.score) for r in leaked_items(documents, benchmark).collect()} == {(1, 1, 1.0), (2, 1, 1.0)}
    assert leaked_items(documents.limit(0), benchmark).count() == 0


def test_likelihood_scores_each_row_by_itself(spark):
    """Rows without an id, with the same id and other texts, and copies."""
    rows = [(1, "a b c", False), (1, "a b", False), (None, "a b c", False), (None, "a b c", True), (2, None, None), (2, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = sorted((r.doc_id or 0, r.n_tokens) for r in likelihood(table).collect())
    assert found == [(0, 4), (0, 4), (1, 3), (1, 4), (2, 1), (2, 1)]
    assert likelihood(table.limit(0)).count() == 0


def test_likelihood_leaves_only_the_table_it_reads(spark):
    def purposes():
        return {x: set(os.listdir(f"{root}/{x}")) for x in os.listdir(root)} if os.path.exists(root) else {}

    root = f"{checkpoint_root(spark).removeprefix('file:')}/tabwise"
    before = purposes()
    rows = spark.createDataFrame([(k, "one two three four " * 5, False) for k in range(9)], "doc_id long, text string, held_out boolean")
    assert likelihood(rows).count() == 9
    assert {x for x, folders in purposes().items() if folders - before.get(x, set())} == {"sequence-values"}
