"""Shuffling many small records as a few rows of packed arrays.

Millions of (hash, document, position) records cost far more as rows than as arrays.  A task
sorts its records by bucket and sends one row per bucket, each column as the bytes of an array;
the task that gets a bucket joins the arrays again.  Buckets follow the session's number of
shuffle partitions, so their size stays the same when that number grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def buckets_of(keys: np.ndarray, count: int) -> np.ndarray:
    """The bucket of each 64-bit key."""
    spread = keys.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)
    return ((spread >> np.uint64(33)) % np.uint64(count)).astype(np.int32)


def schema(*columns: str) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in columns)])


def pack(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket that occurs, with the records of each in their order."""
    kind = np.uint16 if len(buckets) and buckets.max() < 65536 else np.int32
    order = np.argsort(buckets.astype(kind), kind="stable")
    ordered = buckets[order]
    cuts = np.flatnonzero(np.diff(ordered, prepend=-1, append=-1)) if len(ordered) else np.zeros(1, np.int64)
    arrays = [pa.array(ordered[cuts[:-1]], pa.int32())]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def unpack(table: pa.Table, **kinds: type) -> Iterator[np.ndarray]:
    """The arrays of the named columns, joined over all rows; NULL entries are empty."""
    for name, kind in kinds.items():
        yield np.frombuffer(b"".join(x or b"" for x in table[name].to_pylist()), kind)


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal records start in sorted arrays, with the length at the end."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    changed = np.zeros(len(keys[0]) + 1, bool)
    changed[[0, -1]] = True
    for key in keys:
        changed[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)
