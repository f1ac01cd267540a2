"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Hashes are 64-bit; two different words or shingles of one comparison
share a hash with a chance of about one in 10^18.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20240613))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

BLOCK_BYTES = 1 << 20
#: rows whose texts are copied out of a batch together
ROWS_AT_ONCE = 256


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def running_hash(data: bytes) -> np.ndarray:
    """Sums from which :func:`span_hashes` takes the hash of any span of ``data``."""
    codes = np.frombuffer(data, np.uint8)
    _Powers.reach(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * _Powers.up[: len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, the same wherever the span stands."""
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of ``data``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[list[int], list[bytes]]]:
    """Document ids and UTF-8 texts, about ``size`` bytes at a time; NULL texts are empty.

    A text is never cut, so a longer text makes a longer block.
    """
    ids, texts, total = [], [], 0
    slices = (batch.slice(k, ROWS_AT_ONCE) for batch in batches for k in range(0, batch.num_rows, ROWS_AT_ONCE))
    for batch in slices:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            ids.append(doc)
            texts.append(text or b"")
            total += len(texts[-1]) + 1
            if total >= size:
                yield ids, texts
                ids, texts, total = [], [], 0
    if ids:
        yield ids, texts


def joined(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts with a line feed after each, and where each starts."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in texts], out=starts[1:])
    return b"\n".join([*texts, b""]), starts


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, ASCII letters lower-cased, and the first word of each text.

    The second array has one more entry than there are texts.
    """
    data, at = joined(texts)
    data = data.lower()
    starts, ends = word_spans(data)
    return span_hashes(running_hash(data), starts, ends), np.searchsorted(starts, at)


def shingle_sets(texts: list[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    words, first = words_of(texts)
    factor = np.uint64(0xA0761D6478BD642F)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * factor + words[k : len(words) - width + 1 + k] if len(rolled) else rolled
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            whole = b - a
            for word in words[a:b].tolist():
                whole = (whole * 0xE7037ED1A0B428DB + word) % 2**64
            yield np.array([whole], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
