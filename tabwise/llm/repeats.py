"""Removing passages that repeat earlier text, to the byte, in a corpus of any size.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document
with a smaller id, or before in the same one.  The first copy stays.

No machine sees all suffixes.  Each string of ``LENGTH`` bytes has an anchor, the short byte gram
with the least hash in it, which is the same wherever the string occurs.  Neighbouring strings
with one anchor form a stretch, and

1. equal stretches are found by their hashes; all but the first copy go as a whole;
2. where different stretches share an anchor, their texts are brought together and sorted as
   suffixes.  A suffix whose longest previous factor has ``LENGTH`` bytes or more repeats.

Only stretches at the edge of a repeated passage reach the second step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.llm.memory import release
from tabwise.llm.packed import bucket_count, buckets_of, pack, runs, schema, unpack
from tabwise.llm.words import ROWS_AT_ONCE, blocks, joined, running_hash, span_hashes
from tabwise.runtime import fresh_folder

LENGTH = 100
ANCHOR = 24
#: stretches of so much text are compared within a task before any are sent on
TASK_BYTES = 16 << 20
PASSAGES_AT_ONCE = 4_000
NO_ID = -(2**63)


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, first start, number of starts, anchor hash and content hash of each stretch."""
    data, at = joined(texts)
    sums = running_hash(data)
    places = np.arange(max(0, len(data) - ANCHOR + 1))
    grams = span_hashes(sums, places, places + ANCHOR)
    # the hash's upper half, then the place: the least value is the leftmost of the least grams
    least = grams >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach and len(least) > width - reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    lengths = np.diff(at) - 1
    inside = np.zeros(len(data) + 2, np.int8)
    fits = np.flatnonzero(lengths >= LENGTH)
    np.add.at(inside, at[fits], 1)
    np.add.at(inside, at[fits] + lengths[fits] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside, dtype=np.int8))
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64) if len(starts) else starts
    cuts = runs(anchors)
    first, n = starts[cuts[:-1]], np.diff(cuts)
    text = np.searchsorted(at, first, "right") - 1
    return text, first - at[text], n, grams[anchors[cuts[:-1]]], span_hashes(sums, first, first + n - 1 + LENGTH)


def _first_of_each(keys: list[np.ndarray], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records that come first among those with equal keys, and those that repeat an earlier one."""
    order = np.lexsort([starts, docs, *reversed(keys)])
    cuts = runs(*(x[order] for x in keys))
    first = np.repeat(order[cuts[:-1]], np.diff(cuts)) if len(order) else order
    # a repeated row of the table has the same id and start as its first copy and is no repeat
    later = (docs[order] != docs[first]) | (starts[order] != starts[first])
    return order[cuts[:-1]], order[later]


def _send_stretches(count: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        waiting, size = [], 0
        for ids, texts in blocks(batches):
            docs = np.array([NO_ID if x is None else x for x in ids], np.int64)
            text, *rest = _stretches(texts)
            waiting.append((docs[text], *rest))
            size += sum(map(len, texts))
            if size >= TASK_BYTES:
                yield flushed(waiting)
                waiting, size = [], 0
        if waiting:
            yield flushed(waiting)

    def flushed(waiting: list) -> pa.RecordBatch:
        docs, starts, n, anchors, contents = (np.concatenate(x) for x in zip(*waiting, strict=True))
        first, later = _first_of_each([contents], docs, starts)
        chosen = np.concatenate([first, later])
        repeats = np.arange(len(chosen)) >= len(first)
        return pack(
            buckets_of(anchors[chosen], count),
            docs=docs[chosen],
            starts=starts[chosen].astype(np.int32),
            # a stretch known to repeat goes along without its hashes
            sizes=np.where(repeats, -n[chosen], n[chosen]).astype(np.int8),
            anchors=np.where(repeats, np.uint64(0), anchors[chosen]),
            contents=np.where(repeats, np.uint64(0), contents[chosen]),
        )

    return send


def _compare_stretches(count: int):
    def compare(table: pa.Table) -> pa.Table:
        release()
        docs, starts, sizes, anchors, contents = unpack(
            table, docs=np.int64, starts=np.int32, sizes=np.int8, anchors=np.uint64, contents=np.uint64
        )
        gone = np.flatnonzero(sizes < 0)
        rest = np.flatnonzero(sizes > 0)
        rest = rest[np.argsort(anchors[rest])]
        cuts = runs(anchors[rest])
        shared = rest[np.repeat(np.diff(cuts) > 1, np.diff(cuts))] if len(rest) else rest
        first, later = _first_of_each([anchors[shared], contents[shared]], docs[shared], starts[shared])
        first, gone = shared[first], np.concatenate([gone, shared[later]])
        cuts = runs(anchors[first])  # in the order of anchors
        unclear = first[np.repeat(np.diff(cuts) > 1, np.diff(cuts))] if len(first) else first
        chosen = np.concatenate([gone, unclear])
        sizes = np.concatenate([-np.abs(sizes[gone]), sizes[unclear]])
        sent = np.where(sizes > 0, anchors[chosen], np.uint64(0))
        return pa.Table.from_batches(
            [pack(buckets_of(docs[chosen], count), docs=docs[chosen], starts=starts[chosen], sizes=sizes, anchors=sent)]
        )

    return compare


def _by_document(table: pa.Table) -> pa.Table:
    """One row per document: what goes, and the stretches whose text must be compared."""
    docs, starts, sizes, anchors = unpack(table, docs=np.int64, starts=np.int32, sizes=np.int8, anchors=np.uint64)
    order = np.lexsort([starts, docs])
    docs, starts, sizes, anchors = docs[order], starts[order], sizes[order], anchors[order]
    cuts, rows = runs(docs), []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        gone = sizes[a:b] < 0
        spans = merged(starts[a:b][gone], starts[a:b][gone] - sizes[a:b][gone] - 1 + LENGTH)
        rows.append(
            (spans.tobytes(), starts[a:b][~gone].tobytes(), sizes[a:b][~gone].tobytes(), anchors[a:b][~gone].tobytes())
        )
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    names = ("gone", "starts", "sizes", "anchors")
    return pa.table({"id": docs[cuts[:-1]], **{k: pa.array(v, pa.binary()) for k, v in zip(names, columns, strict=True)}})


def merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Spans as rows of start and end, in order, with those that touch or overlap made one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order].astype(np.int64), np.maximum.accumulate(ends[order].astype(np.int64))
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1) if len(starts) else np.flatnonzero(new)
    return np.stack([starts[new], ends[last]], 1)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, froms, passages, keys = [], [], [], []
        for row in batch.to_pylist():
            text = (row["text"] or "").encode()
            starts, sizes = np.frombuffer(row["starts"], np.int32), np.frombuffer(row["sizes"], np.int8)
            keys.append(np.frombuffer(row["anchors"], np.int64))
            for start, n in zip(starts.tolist(), sizes.tolist(), strict=True):
                ids.append(row["id"])
                froms.append(start)
                passages.append(text[start : start + n - 1 + LENGTH])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])), pa.array(ids, pa.int64()), pa.array(froms, pa.int64()), pa.array(passages, pa.binary())],
            ["anchor", "id", "start", "passage"],
        )


def suffix_ranks(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Ranks of the suffixes at ``at`` by their first ``LENGTH`` bytes, by prefix doubling."""
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)]).astype(np.uint64)
    ranks = np.zeros(len(data), np.uint64)
    for k in range(4):
        ranks = ranks << np.uint64(8) | padded[k : k + len(data)]
    known = 4
    while known < LENGTH:
        step = min(known, LENGTH - known)  # the last step overlaps
        beyond = np.concatenate([ranks[step:], np.zeros(step, np.uint64)])
        ranks = np.unique(ranks << np.uint64(32) | beyond, return_inverse=True)[1].astype(np.uint64)
        known += step
    return ranks[at]


def repeated_starts(passages: list[bytes], docs: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(document, start, end) of text in ``passages`` whose longest previous factor reaches ``LENGTH``.

    Suffixes that agree in ``LENGTH`` bytes stand together in suffix order, here in the order of the
    corpus.  So each but the first has its neighbour as previous smaller position, with a common
    prefix of at least ``LENGTH``; the first has no smaller position as close on either side.
    """
    sizes = np.array([len(x) for x in passages], np.int64)
    begins = np.cumsum(sizes) - sizes
    n = sizes - LENGTH + 1
    of = np.repeat(np.arange(len(passages)), n)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    ranks = suffix_ranks(np.frombuffer(b"".join(passages), np.uint8), begins[of] + offset)
    _, later = _first_of_each([ranks], docs[of], starts[of] + offset)
    repeated = np.zeros(len(of), bool)
    repeated[later] = True
    places = np.flatnonzero(repeated)
    cuts = runs(of[places], places - np.arange(len(places)))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        first, last = places[a], places[b - 1]
        doc, start = int(docs[of[first]]), int(starts[of[first]])
        yield doc, start + int(offset[first]), start + int(offset[last]) + LENGTH


def _compare_passages(table: pa.Table) -> pa.Table:
    """Compare passages with the same anchor, as many anchors at once as fit ``PASSAGES_AT_ONCE``."""
    release()
    table = table.sort_by("anchor")
    found, begin = [], 0
    for end in runs(table["anchor"].to_numpy())[1:].tolist():
        if end - begin >= PASSAGES_AT_ONCE or end == table.num_rows:
            part = table.slice(begin, end - begin)
            found += repeated_starts(part["passage"].to_pylist(), part["id"].to_numpy(), part["start"].to_numpy())
            begin = end
    ids, starts, ends = zip(*found, strict=True) if found else ((), (), ())
    return pa.table({"id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()), "end": pa.array(ends, pa.int64())})


def _marked(documents: DataFrame) -> DataFrame:
    """``documents`` with ``gone_whole`` (packed spans) and ``gone_parts`` (list of spans)."""
    spark, count = documents.sparkSession, bucket_count(documents.sparkSession)
    names = ("docs", "starts", "sizes", "anchors")
    folder = fresh_folder(spark, "repeats")
    (
        documents.select("doc_id", "text")
        .mapInArrow(_send_stretches(count), schema(*names, "contents"))
        .groupBy("bucket")
        .applyInArrow(_compare_stretches(count), schema(*names))
        .groupBy("bucket")
        .applyInArrow(_by_document, "id long, gone binary, starts binary, sizes binary, anchors binary")
        .write.parquet(folder)
    )
    known = spark.read.parquet(folder)
    own = F.coalesce(F.col("doc_id"), F.lit(NO_ID))
    parts = (
        documents.select(own.alias("id"), "text")
        .join(known.where(F.octet_length("starts") > 0).drop("gone"), "id")
        .mapInArrow(_cut_out, "anchor long, id long, start long, passage binary")
        .withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(count)))
        .groupBy("bucket")
        .applyInArrow(_compare_passages, "id long, start long, end long")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("gone_parts"))
    )
    spans = known.select("id", F.col("gone").alias("gone_whole")).join(parts, "id", "left")
    # as one column, so that no name of the table can clash
    rows = documents.select(own.alias("id"), F.struct(*(F.col(f"`{x}`") for x in documents.columns)).alias("row"))
    return rows.join(spans, "id", "left").select("row.*", "gone_whole", "gone_parts")


def _spans(whole: bytes | None, parts: list[dict] | None) -> np.ndarray:
    spans = np.frombuffer(whole or b"", np.int64).reshape(-1, 2)
    if parts:
        spans = np.concatenate([spans, np.array([[x["start"], x["end"]] for x in parts], np.int64)])
    return merged(spans[:, 0], spans[:, 1])


def _kept(text: bytes, spans: np.ndarray) -> bytes:
    edges = [0, *spans.ravel().tolist(), len(text)]
    return b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])


def repeated_bytes(documents: DataFrame) -> DataFrame:
    """What is removed from each document, and a digest of what stays.

    ``documents`` needs ``doc_id`` and ``text``; texts are compared as UTF-8 bytes.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and ``spans``
    (their starts and ends).  NULL texts count as empty.  A row that occurs twice with its id is one
    document; a NULL id comes before all others.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = (row["text"] or "").encode()
                spans = _spans(row["gone_whole"], row["gone_parts"])
                removed = int((spans[:, 1] - spans[:, 0]).sum())
                rows.append(
                    (row["doc_id"], len(text), removed, len(spans), hashlib.sha256(_kept(text, spans)).hexdigest(), spans.tolist())
                )
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64())))
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )

    return _marked(documents.select("doc_id", "text")).mapInArrow(
        digest,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>",
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``; rows and other columns stay.

    Where a cut falls inside a character, the rest of the character goes too.  A NULL text stays NULL.
    """
    names = documents.columns
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        slices = (batch.slice(k, ROWS_AT_ONCE) for batch in batches for k in range(0, batch.num_rows, ROWS_AT_ONCE))
        for batch in slices:
            *columns, whole, parts = batch.columns
            texts = [
                x if x is None or not (w or p) else _kept(x.encode(), _spans(w, p)).decode(errors="ignore")
                for x, w, p in zip(columns[place].to_pylist(), whole.to_pylist(), parts.to_pylist(), strict=True)
            ]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return _marked(documents).mapInArrow(cut, documents.schema)
