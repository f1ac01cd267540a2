"""Finding benchmark items inside training texts, also when they were edited.

Seeds are word n-grams of an item that are rare by the frequency of their words in the corpus,
so that a shared seed is no coincidence -- however often the item itself was copied.  A text that
holds a seed is aligned with the item around it (Smith-Waterman over words), which scores copies
with words changed, added or left out.  Every item has seeds, and the size of the corpus does not
change which.

Items come in blocks of about ``BLOCK_WORDS`` words, each sent to all tasks, and every block is
compared with the whole corpus.  No text is moved between tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.llm.memory import release
from tabwise.llm.words import ROWS_AT_ONCE, blocks, joined, mix, running_hash, span_hashes, word_spans

#: some 40,000 items of 50 words, which take about 70 MB in each task
BLOCK_WORDS = 2_000_000
SEED_WORDS = 4
#: a seed is rare when its words meet by chance at fewer than this share of all places; so the
#: number of needless alignments for each GB of text is the same in a corpus of any size
RARE = 1e-8
#: an item with a smaller share of rare seeds consists of common words and keeps all its seeds
LEAST_RARE = 0.5
#: words taken as read before the corpus, so that a small one has rare words too
PRIOR_WORDS = 1_000_000
#: share of an item's words that must align, counted less each difference
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0

_PLAIN = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, without case and ASCII punctuation, and each text's first word."""
    data, at = joined(texts)
    data = data.translate(_PLAIN)
    starts, ends = word_spans(data)
    return span_hashes(running_hash(data), starts, ends), np.searchsorted(starts, at)


def _seeds(words: np.ndarray, n: int = SEED_WORDS) -> np.ndarray:
    rolled = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n if len(rolled) else 0):
        rolled = rolled * np.uint64(0xA0761D6478BD642F) + words[k : k + len(rolled)]
    return mix(rolled)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment: its score as a share of a perfect one, and where it ends in ``passage``."""
    steps = -GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        above = np.maximum(row + GAP, 0)
        above[1:] = np.maximum(above[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(above + steps) - steps  # gaps in the item
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best / (MATCH * len(item)), end


class _Items:
    """A block of items with the seeds that lead to them."""

    def __init__(self, items: list[tuple[int, bytes]]):
        words, first = _words([text for _, text in items])
        self.ids = [i for i, _ in items]
        self.words = [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        self.vocabulary = np.unique(words)
        self.short: dict[bytes, list[int]] = defaultdict(list)
        for k, own in enumerate(self.words):
            if 0 < len(own) < SEED_WORDS:
                self.short[own.tobytes()].append(k)

    def plant(self, counts: np.ndarray, total: int) -> None:
        """Choose each item's seeds, given how often the corpus of ``total`` words has each word."""
        share = np.log((counts + 1) / (total + PRIOR_WORDS))
        own = [_seeds(words) for words in self.words]
        seeds = np.concatenate([*own, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(own), dtype=np.int32), [len(x) for x in own])
        at = np.concatenate([*(np.arange(len(x), dtype=np.int32) for x in own), np.zeros(0, np.int32)])
        chance = [
            np.convolve(share[np.searchsorted(self.vocabulary, words)], np.ones(SEED_WORDS), "valid")
            for words in self.words
            if len(words) >= SEED_WORDS
        ]
        # a seed that many items share leads to an alignment with each
        _, same, sharing = np.unique(seeds, return_inverse=True, return_counts=True)
        cost = np.concatenate([*chance, np.zeros(0)]) + np.log(sharing[same])
        rare = cost < np.log(RARE)
        common = np.bincount(item[rare], minlength=len(own)) < LEAST_RARE * np.bincount(item, minlength=len(own))
        kept = np.flatnonzero(rare | common[item])
        kept = kept[np.argsort(seeds[kept], kind="stable")]
        self.seeds, self.item, self.at = seeds[kept], item[kept], at[kept]
        bits = max(20, (16 * len(kept)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.maybe = np.zeros(1 << bits, bool)
        self.maybe[self.seeds >> self.shift] = True

    def found(self, texts: list[bytes]) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item id, score, first word, end word) of every item found in each text."""
        words, first = _words(texts)
        seeds = _seeds(words)
        for text in np.flatnonzero(np.diff(first) < SEED_WORDS).tolist() if self.short else ():
            own = words[first[text] : first[text + 1]]
            for k in self.short.get(own.tobytes(), ()):
                yield text, self.ids[k], 1.0, 0, len(own)
        hits = np.flatnonzero(self.maybe[seeds >> self.shift])
        low, high = np.searchsorted(self.seeds, seeds[hits]), np.searchsorted(self.seeds, seeds[hits], "right")
        spots: dict[tuple[int, int], list[int]] = defaultdict(list)
        texts_of = np.searchsorted(first, hits, "right") - 1
        for hit, text, a, b in zip(hits.tolist(), texts_of.tolist(), low.tolist(), high.tolist(), strict=True):
            if a < b and hit + SEED_WORDS <= first[text + 1]:
                for k in range(a, b):
                    spots[text, int(self.item[k])].append(hit - int(self.at[k]))
        for (text, k), starts in spots.items():
            item, best = self.words[k], (0.0, 0, 0)
            reach, done = len(item) // 2 + SEED_WORDS, -1
            for start in sorted(starts):
                if start <= done:  # the last passage holds it
                    continue
                a, b = max(start - reach, int(first[text])), min(start + len(item) + 2 * reach, int(first[text + 1]))
                done = start + reach
                score, end = align(item, words[a:b])
                if score > best[0]:
                    best = (score, max(a, a + end - len(item)) - int(first[text]), a + end - int(first[text]))
            if best[0] >= LEAST_SCORE:
                yield text, self.ids[k], *best


def _batches(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The items with an id and a text, each once, in lists of about ``BLOCK_WORDS`` words."""
    rows = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append((row.item_id, row.text.encode()))
        size += row.text.count(" ") + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _item_blocks(documents: DataFrame, benchmark: DataFrame) -> Iterator[_Items]:
    """Items in blocks, seeds chosen by the word counts of all ``documents``."""
    for block in _batches(benchmark):
        items = _Items(block)
        vocabulary = items.vocabulary

        def count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray = vocabulary) -> Iterator[pa.RecordBatch]:
            release()
            counts = np.zeros(len(vocabulary) + 1, np.int64)  # the last counts all words
            for _, texts in blocks(batches):
                words, _ = _words(texts)
                at = np.minimum(np.searchsorted(vocabulary, words), max(0, len(vocabulary) - 1))
                if len(vocabulary):
                    counts[:-1] += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
                counts[-1] += len(words)
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["word", "n"])

        counts = np.zeros(len(vocabulary) + 1, np.int64)
        counted = documents.select("doc_id", "text").mapInArrow(count, "word long, n long")
        for word, n in counted.groupBy("word").agg(F.sum("n")).collect():  # one row per word of the block
            counts[word] = n
        items.plant(counts[:-1], int(counts[-1]))
        yield items


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item found in it.

    Returns ``doc_id``, ``item_id``, ``score`` (1 for a whole copy), ``first_word`` and ``end_word``
    (where the best match lies, in words of the text).  Documents without a match have no row.
    NULL and empty texts or items match nothing.  An item of fewer than ``SEED_WORDS`` words is found in
    texts that hold nothing else: within other text, so few words are no evidence.  Each row is searched
    by itself, so a repeated row gives its matches again, and of equally good matches the first counts.
    """

    def search(items: _Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            release()
            for ids, texts in blocks(batches):
                if found := list(items.found(texts)):
                    text, item, score, start, end = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([ids[k] for k in text], pa.int64()),
                            pa.array(item, pa.int64()),
                            pa.array(score, pa.float64()),
                            pa.array(start, pa.int64()),
                            pa.array(end, pa.int64()),
                        ],
                        ["doc_id", "item_id", "score", "first_word", "end_word"],
                    )

        return run

    schema = "doc_id long, item_id long, score double, first_word long, end_word long"
    parts = [
        documents.select("doc_id", "text").mapInArrow(search(items), schema)
        for items in _item_blocks(documents, benchmark)
    ]
    return reduce(DataFrame.unionAll, parts, documents.sparkSession.createDataFrame([], schema))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` in which no benchmark item was found, all columns unchanged."""

    def clean(items: _Items, place: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            release()
            slices = (batch.slice(k, ROWS_AT_ONCE) for batch in batches for k in range(0, batch.num_rows, ROWS_AT_ONCE))
            for batch in slices:
                texts = [x or b"" for x in batch.column(place).cast(pa.binary()).to_pylist()]
                keep = np.ones(len(texts), bool)
                keep[[text for text, *_ in items.found(texts)]] = False
                yield batch.filter(pa.array(keep))

        return run

    kept = documents
    for items in _item_blocks(documents, benchmark):
        kept = kept.mapInArrow(clean(items, documents.columns.index("text")), documents.schema)
    return kept
