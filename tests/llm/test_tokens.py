"""Encoding, token files and length histograms against the tokenizer library itself."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabwise.llm.bpe import BpeCodec, KnownWords, encoded_documents
from tabwise.llm.grammar import LEAST_PAIRS, Grammar, compress, expand_part, read_documents, read_token_files, write_token_files
from tabwise.llm.tokens import WordEncoder, length_histogram
from tabwise.runtime import fresh_folder

ODD = [None, "", "  \n\n", "a<|endoftext|>b", "İstanbul ΑΣ é x\x1cy w's I'LL '''s 12345", "a\x85b c 🎉", "ab" * 2000, "the the the"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def table(spark, small_dir):
    odd = spark.createDataFrame([(10_000_000 + i, x) for i, x in enumerate(ODD)], "doc_id long, text string")
    return spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").union(odd)


def test_codec_equals_the_library(table, path):
    codec, library = BpeCodec(path), Tokenizer.from_file(path)
    rows = table.collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert codec.encode(row.text or "") == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)
    counts = {r.doc_id: (r.n_tokens, list(r.ids)) for r in encoded_documents(table, path, with_ids=True).collect()}
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert counts[row.doc_id] == (len(ids), ids)


def test_known_words_take_little_memory(path):
    # made-up words, none of them twice, with one that all texts share
    known = KnownWords(BpeCodec(path))
    tracemalloc.start()
    for k in range(0, 400_000, 20_000):
        known.meet({"Shared,", *(f"{i * 7919:x}" for i in range(k, k + 20_000))})
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 110e6
    assert known.texts["Shared,"] == known.codec.decode(known.codec.encode("Shared,"))
    assert known.ids["Shared,"] == " ".join(map(str, known.codec.encode("Shared,")))


def test_letters_are_encoded_once_for_all_spellings_of_a_word(path):
    texts = ["House house, HOUSE. (house", None, "Straße, straße ΑΣ. K. don't. 'sa ÿŸ! Привет, µm ×2 ªº! e\u0301. a\tb,\tC </w>", *ODD]
    encoder, library = WordEncoder(path), Tokenizer.from_file(path)
    ids, sizes = encoder.encode(pa.array(texts))
    expected = [library.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert sizes.tolist() == [len(x) for x in expected] and ids.tolist() == sum(expected, [])
    assert {x for x in encoder.known if "house" in x.lower()} == {"house", "(house"}


def test_token_files_give_every_document_back(spark, table, path):
    folder = fresh_folder(spark, "test-token-files")
    write_token_files(table, folder, path, 2, 3)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark.read.parquet(folder)).collect()}
    library, start = Tokenizer.from_file(path), 0
    for row in table.orderBy("doc_id").collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[row.doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    some = {r.doc_id: r.text for r in table.orderBy("doc_id").collect()[::40]} | {10_000_000 + i: x for i, x in enumerate(ODD)}
    single = {r.doc_id: r.ids for r in read_documents(spark.read.parquet(folder), [*some, -5]).collect()}
    assert single == {k: [*library.encode(x or "", add_special_tokens=False).ids, 2] for k, x in some.items()}
    assert read_documents(spark.read.parquet(folder), []).count() == 0


def test_token_files_of_repeated_rows_and_an_empty_table(spark, path):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    for table, sizes in ((rows, [(None, 0, 2), (1, 2, 3), (1, 5, 3)]), (rows.limit(0), [])):
        folder = fresh_folder(spark, "test-token-files")
        write_token_files(table, folder, path, 2, 3)
        found = read_token_files(spark.read.parquet(folder)).orderBy("start").collect()
        assert [(r.doc_id, r.start, r.n_tokens) for r in found] == sizes


def test_grammar_expands_parts_of_a_sequence():
    ids = np.tile(np.array([5, 6, 7, 5, 6, 1], np.uint32), 500)
    last = ids == 1
    sequence, ends, rounds = compress(ids, last, 10)
    grammar = Grammar(np.concatenate(rounds), np.array([len(x) for x in rounds]), 10)
    assert len(sequence) < len(ids) / 3
    assert (grammar.expand(sequence) == ids).all()
    cuts = np.flatnonzero(ends) + 1
    assert (grammar.expand(sequence[cuts[3] : cuts[4]]) == ids[:6]).all()
    assert (expand_part(sequence[cuts[3] : cuts[4]], np.concatenate(rounds), 10) == ids[:6]).all()


def test_no_frequent_pair_is_left():
    random = np.random.default_rng(3)
    phrases = [random.integers(3, 60, n) for n in (2, 5, 40, 300)]
    parts = [phrases[k] if k < 4 else random.integers(3, 60, 3) for k in random.integers(0, 8, 4000)]
    for ids in (np.concatenate(parts), np.full(5000, 7), np.zeros(0, int), np.array([4])):
        ids = ids.astype(np.uint32)
        last = np.arange(1, len(ids) + 1) % 1000 == 0
        last[-1:] = True
        sequence, ends, rounds = compress(ids, last, 100)
        grammar = Grammar(np.concatenate([*rounds, np.zeros((0, 2), np.uint32)]), np.array([len(x) for x in rounds], int), 100)
        assert (grammar.expand(sequence) == ids).all() and ends.sum() == last.sum()
        inside = ~ends[:-1]
        _, counts = np.unique(np.stack([sequence[:-1][inside], sequence[1:][inside]]), axis=1, return_counts=True)
        assert (counts < LEAST_PAIRS).all()


def test_histogram_answers_every_limit(table, path):
    library = Tokenizer.from_file(path)
    lengths = np.array([len(library.encode(r.text or "", add_special_tokens=False).ids) for r in table.collect()])
    for row in length_histogram(table, path).collect():
        limit = row.context_limit
        assert row.n_documents == (lengths == limit).sum() and row.n_at_least == (lengths >= limit).sum()
        assert row.tokens_kept == np.minimum(lengths, limit).sum() and row.tokens_cut == np.maximum(lengths - limit, 0).sum()
        assert row.share_within == pytest.approx((lengths <= limit).mean())
