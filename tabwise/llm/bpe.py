"""Byte-pair encoding and decoding with a published vocabulary.

Words are cut and normalised by the vocabulary's own rules.  The merges of a word are found in
a segment tree over the ranks of its adjacent symbol pairs: the root holds the lowest rank and,
among equals, the leftmost place, so each merge costs a few updates on the way to the root
however long the word is.  Words of similar length have their trees in one array and merge in step.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tabwise.llm import memory

PLACE_BITS = 32
PLACE_MASK = (1 << PLACE_BITS) - 1
NO_MERGE = np.iinfo(np.int64).max
#: leaves of the trees that merge in step
LEAVES_AT_ONCE = 1 << 19
CACHED_WORDS = 250_000
#: documents encoded before their rows are given out
ROWS_AT_ONCE = 256


class BpeCodec:
    """Encodes texts to ids and ids to text as the tokenizer file at ``path`` defines."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        pairs = np.array([self.ids[a] << 32 | self.ids[b] for a, b in merges] + [NO_MERGE], np.int64)
        self.merged = np.array([self.ids[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        # the id of each character inside a word and at its end; the last column stands for all others
        letters = [x for x in self.ids if len(x) == 1]
        self.symbols = np.full((2, max(map(ord, letters), default=0) + 2), -1)
        for letter in letters:
            self.symbols[:, ord(letter)] = self.ids[letter], self.ids.get(letter + self.suffix, -1)
        self.special = {x["content"]: x["id"] for x in rules["added_tokens"]}
        self.tokens = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        # one object for each id, however many words hold it
        self.numbers = np.arange(max(self.tokens, default=0) + 1).astype(object)
        self.between = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.cut = library.pre_tokenizer.pre_tokenize_str
        self.joint = library.decoder.decode if library.decoder else " ".join
        # tuples of numbers, which the garbage collector leaves alone
        self.pieces: dict[str, tuple[int, ...]] = {}

    def _entries(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank and place of symbol pairs in one number, so that the least is the merge to apply."""
        pairs = left << 32 | right
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.ranks[found] << PLACE_BITS | places, NO_MERGE)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply to each row the lowest-ranked merge, leftmost first, until none is left.

        ``symbols`` holds one word per row, with -1 in the first column and from the end of the word on;
        its number of columns is a power of two.  A symbol that was merged into the one before becomes -1.
        """
        rows, width = symbols.shape
        places = np.arange(width)
        tree = np.full((rows, 2 * width), NO_MERGE)
        tree[:, width:-1] = self._entries(symbols[:, :-1], symbols[:, 1:], places[:-1])
        level = width
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2
        after, before = np.tile(places + 1, (rows, 1)), np.tile(places - 1, (rows, 1))
        row = np.arange(rows)
        while len(row := row[tree[row, 1] != NO_MERGE]):
            best = tree[row, 1]
            at = best & PLACE_MASK
            gone, left = after[row, at], before[row, at]
            beyond = after[row, gone]
            symbol = symbols[row, at] = self.merged[best >> PLACE_BITS]
            symbols[row, gone] = -1
            after[row, at], before[row, beyond] = beyond, at
            node = width + np.stack([gone, at, left])
            tree[row, node] = [
                np.full(len(row), NO_MERGE),
                self._entries(symbol, symbols[row, beyond], at),
                self._entries(symbols[row, left], symbol, left),
            ]
            while node[0, 0] > 1:
                tree[row, node >> 1] = np.minimum(tree[row, node], tree[row, node ^ 1])
                node >>= 1
        return symbols

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids of pieces not met before."""
        by_width: dict[int, list[str]] = defaultdict(list)
        for piece in set(pieces).difference(self.pieces):
            # with a free column on either side of the word
            by_width[1 << (len(piece) + 1).bit_length()].append(piece)
        for width, alike in by_width.items():
            for some in batched(alike, max(1, LEAVES_AT_ONCE // width)):
                codes = np.frombuffer("".join(some).encode("utf-32-le"), "<u4")
                codes = np.minimum(codes, self.symbols.shape[1] - 1)
                sizes = np.fromiter(map(len, some), np.int64, len(some))
                places = np.arange(1, width + 1)
                symbols = np.full((len(some), width), -1)
                symbols[:, 1:][places[:-1] <= sizes[:, None]] = self.symbols[0, codes]
                symbols[np.arange(len(some)), sizes] = self.symbols[1, codes[np.cumsum(sizes) - 1]]
                symbols = self.merge(symbols)
                there = symbols >= 0
                ids, ends = self.numbers[symbols[there]].tolist(), np.cumsum(there.sum(1)).tolist()
                self.pieces.update(zip(some, [tuple(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)], strict=True))

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``; strings of special tokens become their ids."""
        out: list[int] = []
        for part in self.between.split(text) if self.between else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                pieces = [piece for piece, _ in self.cut(self.normalize(part))]
                self._learn(pieces)
                for piece in pieces:
                    out += self.pieces[piece]
        return out

    def encode_words(self, words: list[str]) -> list[Sequence[int]]:
        """Ids of each word, as :meth:`encode` gives them, with the cutting done for all at once."""
        together = " ".join(words)
        special = [x for x in self.special if x in together]
        plain = [x for x in words if len(x.split()) == 1 and not (special and any(y in x for y in special))]
        text = self.normalize(" ".join(plain))
        parts = text.split(" ")
        if len(parts) != len(plain) or not plain:
            return [self.encode(x) for x in words]
        found: list[tuple[int, ...]] = [()] * len(plain)
        k, end = 0, len(parts[0])
        cut = self.cut(text)
        self._learn([piece for piece, _ in cut])
        for piece, (start, _) in cut:
            while start >= end:
                k += 1
                end += len(parts[k]) + 1
            found[k] += self.pieces[piece]
        by_word = dict(zip(plain, found, strict=True))
        return [by_word[x] if x in by_word else self.encode(x) for x in words]

    def decode(self, ids: Sequence[int]) -> str:
        """Text of ``ids``, special tokens included."""
        return self.joint([self.tokens[i] for i in ids if i in self.tokens])


class KnownWords:
    """Ids and decoded text of the words that this Python worker has met, up to a fixed number."""

    def __init__(self, codec: BpeCodec):
        self.codec = codec
        #: decimal ids of each word, joined by spaces
        self.ids: dict[str, str] = {}
        #: text of the words that decode to another
        self.texts: dict[str, str] = {}

    def meet(self, words: set[str]) -> None:
        """Encode and decode those of ``words`` that are not known."""
        if len(self.ids) > CACHED_WORDS:
            for cache in (self.ids, self.texts):
                needed = {word: cache[word] for word in words.intersection(cache)}
                cache.clear()
                cache.update(needed)
            self.codec.pieces.clear()
        missing = list(words.difference(self.ids))
        for word, ids in zip(missing, self.codec.encode_words(missing), strict=True):
            self.ids[word] = " ".join(map(str, ids))
            if (text := self.codec.decode(ids)) != word:
                self.texts[word] = text


@lru_cache(maxsize=1)
def _known_words(path: str) -> KnownWords:
    return KnownWords(BpeCodec(path))


memory.clears(_known_words.cache_clear)


def encoded_documents(documents: DataFrame, tokenizer_path: str, with_ids: bool = False) -> DataFrame:
    """Encode and decode every text; one row per document with counts and digests.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  NULL and empty texts
    have no ids and decode to the empty text.  Returns ``doc_id``, ``n_tokens``, ``ids_sha256``
    (of the decimal ids joined by one space) and ``decoded_sha256`` (of the decoded text); ``with_ids``
    adds the ids themselves as the array ``ids``.

    Merges never cross white space, so texts are encoded word by word and each task keeps the
    words it has met, up to a fixed number.  This needs a vocabulary that drops white space.
    """

    def split(text: str | None) -> list[str]:
        return (text or "").replace("\n", " ").split(" ")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory.release(keep=_known_words.cache_clear)
        known = _known_words(tokenizer_path)
        slices = (batch.slice(k, ROWS_AT_ONCE) for batch in batches for k in range(0, batch.num_rows, ROWS_AT_ONCE))
        for batch in slices:
            counts, ids_digests, text_digests, numbers = [], [], [], []
            texts = batch.column(1).to_pylist()
            known.meet(set().union(*map(split, texts)))
            for text in texts:
                found = list(filter(known.ids.__getitem__, split(text)))
                ids = " ".join(map(known.ids.__getitem__, found))
                counts.append(ids.count(" ") + 1 if found else 0)
                ids_digests.append(hashlib.sha256(ids.encode()).hexdigest())
                text_digests.append(hashlib.sha256(" ".join(map(known.texts.get, found, found)).encode()).hexdigest())
                if with_ids:
                    numbers.append(np.array(ids.split(), np.int32))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(text_digests)]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(numbers, pa.list_(pa.int32()))] * with_ids, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(encode, schema)
