"""Token ids of many texts from a tokenizer file, and the exact histogram of text lengths."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwise.llm import memory

CACHED_PARTS = 1_000_000
#: bytes of text that are encoded together
BLOCK_BYTES = 8 << 20
#: letters that fold case alone, whatever their neighbours, and then ASCII marks; an apostrophe can belong to letters
_PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]*)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"


def _spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The spans of ``values`` with these starts and sizes, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class WordEncoder:
    """Ids of texts, encoding each distinct word once while it stays among the kept ones.

    Fits tokenizers that never join symbols across white space and drop it.  Where they also fold
    case and keep letters apart from marks, the letters of a word are encoded once for all its
    spellings: ``House``, ``house,`` and ``house.`` share them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        ids = self.tokenizer.get_vocab(with_added_tokens=True)
        #: whether each id ends a part of a word
        self.closes = np.zeros(max(ids.values()) + 1, bool)
        self.closes[[i for token, i in ids.items() if suffix and token.endswith(suffix)]] = True
        together, apart = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("House.,", "house .,"))
        self.has_parts = bool(suffix) and together == apart
        #: ids of letters, marks and other whole words, as the bytes of unsigned 32-bit little-endian numbers
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, parts: list[str]) -> None:
        """Keep the ids of ``parts``, none of which is empty."""
        plain = [x for x in parts if re.match(_PLAIN, x)] if self.has_parts else []
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(plain):  # else the tokenizer cuts one of them further
                self._keep(plain, ids, np.concatenate([[0], ends]))
                parts = [x for x in parts if x not in self.known]
        if parts:
            found = self.tokenizer.encode(" ".join(parts), add_special_tokens=False)
            starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in parts])])
            at = np.array([a for a, _ in found.offsets], np.int64)
            self._keep(parts, np.array(found.ids, "<u4"), np.searchsorted(at, starts))

    def _keep(self, parts: list[str], ids: np.ndarray, cuts: np.ndarray) -> None:
        data, cuts = ids.tobytes(), (4 * cuts).tolist()
        self.known.update(zip(parts, [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], strict=True))

    def _ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and how many each has."""
        if self.has_parts:
            cut = pc.extract_regex(words, _PLAIN)
            letters, marks = (pc.struct_field(cut, x) for x in ("letters", "marks"))
            words = pa.concat_arrays([pc.coalesce(pc.utf8_lower(letters), words), marks.fill_null("")])
        coded = words.dictionary_encode()
        parts = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_PARTS:
            self.known = {"": b""}
        if missing := [x for x in parts if x not in self.known]:
            self._learn(missing)
        found = [self.known[x] for x in parts]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        # a row for each word, with its parts in order
        places = coded.indices.to_numpy().reshape(1 + self.has_parts, -1).T
        ids = _spans(np.frombuffer(b"".join(found), "<u4"), (np.cumsum(sizes) - sizes)[places.ravel()], sizes[places.ravel()])
        return ids, sizes[places].sum(1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has; NULL texts have none."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        spelled = words.flatten().dictionary_encode()
        ids, sizes = self._ids_of(spelled.dictionary)
        places = spelled.indices.to_numpy()
        found = _spans(ids, (np.cumsum(sizes) - sizes)[places], sizes[places])
        last = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
        return found, np.diff(np.concatenate([[0], np.cumsum(sizes[places])])[last])


def text_blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, in slices with about ``BLOCK_BYTES`` of text in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES, prepend=-1, append=-1)).tolist()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(a, b - a)


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(path)


memory.clears(encoder.cache_clear)


def length_histogram(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """What each context limit keeps and cuts, from the exact histogram of encoded lengths.

    One row for every length that occurs (texts without ids and NULL texts have length 0), taken
    as a context limit: ``n_documents`` of exactly this length, ``n_at_least`` of this length or
    more, ``tokens_at_least`` in those, ``share_within`` of documents that fit into the limit,
    ``tokens_kept`` when every document is cut to the limit, ``tokens_cut``.  An empty table gives
    no rows.  Only the histogram is ordered, and it has at most one row per distinct length.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        for batch in text_blocks(batches, 0):
            values, n = np.unique(words.encode(batch.column(0))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["context_limit", "n"])

    histogram = (
        documents.select("text")
        .mapInArrow(lengths, "context_limit long, n long")
        .groupBy("context_limit")
        .agg(F.sum("n").alias("n_documents"))
    )
    longer = W.orderBy(F.desc("context_limit"))
    everything = W.partitionBy()
    tokens = F.col("context_limit") * F.col("n_documents")
    return (
        histogram.select(
            "context_limit",
            "n_documents",
            F.sum("n_documents").over(longer).alias("n_at_least"),
            F.sum(tokens).over(longer).alias("tokens_at_least"),
            F.sum("n_documents").over(everything).alias("total"),
            F.sum(tokens).over(everything).alias("total_tokens"),
        )
        .withColumn("longer", F.col("n_at_least") - F.col("n_documents"))
        .withColumn("tokens_cut", F.col("tokens_at_least") - F.col("context_limit") * F.col("n_at_least"))
        .select(
            "context_limit",
            "n_documents",
            "n_at_least",
            "tokens_at_least",
            (1 - F.col("longer") / F.col("total")).alias("share_within"),
            (F.col("total_tokens") - F.col("tokens_cut")).alias("tokens_kept"),
            "tokens_cut",
        )
    )
