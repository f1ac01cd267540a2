"""Texts rearranged for fill-in-the-middle training, cut between units of text.

A unit is a run of ASCII letters or one other character.  Where each unit of a text starts is kept
as a learned index: straight segments that predict the start from the unit's rank within a fixed
error, and the error of each prediction in one byte.  Every cut of a text is looked up in its index.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: percentage of texts that are rearranged, and of these the ones that start with the suffix
REARRANGED, SUFFIX_FIRST = 90, 20
#: largest error of a segment; errors are stored as signed bytes
MOST_ERROR = 127

_ADDED = StructType([
    StructField("seed", IntegerType()), StructField("n_units", LongType()), StructField("form", StringType()),
    StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()), StructField("output", StringType()),
])


@dataclass(frozen=True)
class RankIndex:
    """Positions by rank: segments as first ranks, positions there and slopes, and each rank's error."""

    firsts: list[int]
    bases: list[int]
    slopes: list[float]
    errors: np.ndarray

    @classmethod
    def fit(cls, positions: np.ndarray) -> RankIndex:
        """Halve segments until each predicts its positions to ``MOST_ERROR``."""
        firsts, bases, slopes, errors = [], [], [], np.zeros(len(positions), np.int8)
        waiting = [(0, len(positions))] if len(positions) else []
        while waiting:
            a, b = waiting.pop()
            base = int(positions[a])
            slope = (int(positions[b - 1]) - base) / max(1, b - 1 - a)
            missed = positions[a:b] - base - np.floor(np.arange(b - a) * slope + 0.5).astype(np.int64)
            if abs(missed).max() > MOST_ERROR:
                waiting += [((a + b) // 2, b), (a, (a + b) // 2)]
                continue
            firsts.append(a)
            bases.append(base)
            slopes.append(slope)
            errors[a:b] = missed
        return cls(firsts, bases, slopes, errors)

    def position(self, rank: int) -> int:
        k = bisect_right(self.firsts, rank) - 1
        predicted = self.bases[k] + int(np.floor((rank - self.firsts[k]) * self.slopes[k] + 0.5))
        return predicted + int(self.errors[rank])


def unit_starts(text: str) -> np.ndarray:
    """Where each unit of ``text`` starts, in code points, and the text's length at the end."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = np.zeros(len(codes) + 1, bool)
    letter[1:] = (codes | 32) - np.uint32(97) < 26
    return np.append(np.flatnonzero(~(letter[1:] & letter[:-1])), len(codes))


def _draws(seed: int, doc_id: object) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def rearrange(text: str, index: RankIndex, draws: list[int]) -> tuple[str, int | None, int | None, str]:
    """Form, characters of prefix and middle, and the output for one text."""
    units = len(index.errors) - 1
    if not text or any(x in text for x in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= REARRANGED:
        return "plain", None, None, text
    a, b = (index.position(x) for x in sorted((draws[0] % (units + 1), draws[1] % (units + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < SUFFIX_FIRST:
        return "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def rearranged(documents: DataFrame, seeds: Sequence[int] = (1,)) -> DataFrame:
    """One row for each document and seed, with the rearranged text as ``output``.

    Adds ``seed``, ``n_units``, ``form`` (``psm``: prefix, suffix, middle; ``spm``: suffix first;
    ``plain``: as it was), ``prefix_chars``, ``middle_chars`` (NULL if plain) and ``output``; columns of
    these names are replaced.  Cuts and form follow from the seed and ``doc_id`` alone, so rows that
    repeat an id are drawn alike, and rows without an id as if it were ``None``.  NULL texts are empty;
    empty texts and those that hold a marker stay plain.  An empty table stays empty.
    """
    kept = documents.drop(*_ADDED.names)
    id_at, text_at = kept.columns.index("doc_id"), kept.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(k, 256) for batch in batches for k in range(0, batch.num_rows, 256))
        for batch in slices:
            texts = [x or "" for x in batch.column(text_at).to_pylist()]
            indexes = [RankIndex.fit(unit_starts(x)) for x in texts]
            for seed in seeds:
                ids = batch.column(id_at).to_pylist()
                rows = [rearrange(x, i, _draws(seed, d)) for x, i, d in zip(texts, indexes, ids, strict=True)]
                columns = list(zip(*rows, strict=True))
                added = [
                    pa.array([seed] * len(rows), pa.int32()), pa.array([len(i.errors) - 1 for i in indexes], pa.int64()),
                    pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *_ADDED.names])

    return kept.mapInArrow(cut, StructType([*kept.schema.fields, *_ADDED.fields]))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged one was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(part, F.lit(k)) for k in (1, 2, 3))
    return (
        F.when(F.col(form) == "psm", F.concat(first, middle, second))
        .when(F.col(form) == "spm", F.concat(second, middle, first))
        .otherwise(F.col(output))
    )
