"""Token files compressed by a grammar, with decoding of single documents.

Documents lie in ascending ``doc_id`` order, cut into shards.  Each shard is one row of a Parquet
table and has its own grammar (Re-Pair): pairs of neighbouring ids that occur often are replaced
by a new id, again and again, until no pair occurs ``LEAST_PAIRS`` times.  A pair never reaches over
the end of a document, so a document is decoded from its own part of the sequence alone.

Columns of a shard: ``part`` and ``block`` (its place in the order), ``first_doc`` and ``last_doc``
(the least and greatest id in it), ``n_ids``, ``vocabulary``
(the first id that stands for a pair), and as bytes
``doc_ids`` (int64), ``offsets`` (int64: where each document starts in the sequence, and its end),
``lengths`` (int64: ids of each document), ``rules`` (uint32: the two ids that each new id stands
for), ``rounds`` (int64: how many rules each round made), ``expanded`` (uint32: the number of ids
each rule stands for) and ``sequence`` (uint32).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabwise.llm.tokens import encoder, text_blocks

SHARD_IDS = 2_000_000
#: a table of slots that stays in a processor's cache
SLOT_BITS = 18
#: a wider one, where few pairs share a slot
WIDE_BITS = 21
LEAST_PAIRS = 8
#: stands for a NULL id
NO_ID = -(2**63)

SHARD_SCHEMA = (
    "part int, block int, first_doc long, last_doc long, n_ids long, vocabulary long, doc_ids binary, offsets binary, lengths binary, rules binary, "
    "rounds binary, expanded binary, sequence binary"
)


def compress(ids: np.ndarray, last: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Replace pairs in ``ids`` until none occurs ``LEAST_PAIRS`` times.

    ``last`` marks the last id of each document; new ids start at ``first_rule``.  Each round
    counts pairs in a table of slots, one pair to a slot, and replaces a pair wherever it is more
    frequent than the pairs that overlap it.  A pair that is rare stays so, and only places next to
    a new id are looked at again; while they are many, a count in wider slots first drops most rare
    pairs, which would only stand in the way of others.  Returns the sequence, its ``last`` marks and the rules of each
    round as arrays of two columns.
    """
    ids, last, size = ids.copy(), last.copy(), len(ids)
    after, before = np.arange(1, size + 1, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
    gone, owner, names = np.zeros(size, bool), np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.uint32)
    rounds: list[np.ndarray] = []
    places = np.flatnonzero(~last[:-1]).astype(np.int32)
    while len(places):
        pairs = ids[places].astype(np.uint64) << np.uint64(32) | ids[after[places]]
        spread = pairs * np.uint64(0x9E3779B97F4A7C15)
        if len(places) > 1 << SLOT_BITS:
            wide = (spread >> np.uint64(64 - WIDE_BITS)).view(np.int64)
            often = (np.bincount(wide, minlength=1 << WIDE_BITS) >= LEAST_PAIRS)[wide]
            places, pairs, spread = places[often], pairs[often], spread[often]
        slots = (spread >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        owner[slots] = pairs
        fits = owner[slots] == pairs
        counts = np.bincount(slots[fits], minlength=1 << SLOT_BITS)
        counts[counts < LEAST_PAIRS] = 0
        weight = np.where(fits, counts[slots], 0)
        waits = ~fits | (weight > 0)
        # equally frequent pairs go by their slot; only a pair that overlaps itself (a a a) ties
        weight = np.where(weight > 0, weight << SLOT_BITS | slots, 0)
        chosen = _peaks(weight, after[places[:-1]] == places[1:])
        active = np.zeros(size, bool)
        active[places[waits]] = True
        if len(chosen):
            made = np.unique(slots[chosen])
            names[made] = np.arange(first_rule, first_rule + len(made), dtype=np.uint32)
            rounds.append(np.stack([owner[made] >> np.uint64(32), owner[made] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
            first_rule += len(made)
            left = places[chosen]
            right = after[left]
            ids[left], last[left], after[left] = names[slots[chosen]], last[right], after[right]
            before[after[right]] = left
            gone[right] = True
            active[left] = True
            active[before[left[before[left] >= 0]]] = True
            active &= ~(gone | last)
        places = np.flatnonzero(active).astype(np.int32)
    return ids[~gone], last[~gone], rounds


def _peaks(weight: np.ndarray, touches: np.ndarray) -> np.ndarray:
    """Places heavier than both neighbours, and every second place of a run of equal ones that is.

    ``touches`` tells whether each place but the first follows directly on the one before it.
    """
    starts = np.flatnonzero(np.concatenate([[True], ~touches | (weight[1:] != weight[:-1])]))
    level = weight[starts]
    meets = touches[starts[1:] - 1]
    high = level > 0
    high[1:] &= ~meets | (level[1:] > level[:-1])
    high[:-1] &= ~meets | (level[:-1] > level[1:])
    halves = (np.diff(starts, append=len(weight))[high] + 1) // 2
    steps = np.arange(halves.sum()) - np.repeat(np.cumsum(halves) - halves, halves)
    return np.repeat(starts[high], halves) + 2 * steps


class Grammar:
    """Expands sequences of a shard back to token ids."""

    def __init__(self, rules: np.ndarray, rounds: np.ndarray, first_rule: int):
        self.flat = np.arange(first_rule, dtype=np.uint32)
        self.at = np.arange(first_rule + 1, dtype=np.int64)
        done = 0
        for size in rounds.tolist():
            pairs = rules[done : done + size].astype(np.int64)
            lengths = (self.at[pairs + 1] - self.at[pairs]).sum(1)
            self.flat = np.concatenate([self.flat, self.expand(pairs.ravel())])
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(lengths)])
            done += size

    def lengths(self, sequence: np.ndarray) -> np.ndarray:
        places = sequence.astype(np.int64)
        return self.at[places + 1] - self.at[places]

    def expand(self, sequence: np.ndarray) -> np.ndarray:
        lengths = self.lengths(sequence)
        ends = np.cumsum(lengths)
        shift = np.repeat(self.at[sequence.astype(np.int64)] - (ends - lengths), lengths)
        return self.flat[shift + np.arange(len(shift))]


def expand_part(sequence: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Token ids of a part of a sequence, by expanding only the rules that occur in it."""
    while (pairs := sequence >= first_rule).any():
        wide = np.repeat(sequence, 1 + pairs)
        at = np.flatnonzero(pairs) + np.arange(pairs.sum())
        wide[at], wide[at + 1] = rules[sequence[pairs] - first_rule].T
        sequence = wide
    return sequence


def _shard(part: int, block: int, docs: list[int | None], ids: np.ndarray, lengths: np.ndarray, vocabulary: int) -> dict:
    last = np.zeros(len(ids), bool)
    last[np.cumsum(lengths) - 1] = True
    sequence, last, rounds = compress(ids, last, vocabulary)
    rules = np.concatenate([*rounds, np.zeros((0, 2), np.uint32)])
    sizes = np.array([len(x) for x in rounds], np.int64)
    grammar = Grammar(rules, sizes, vocabulary)
    docs = [NO_ID if x is None else x for x in docs]
    return {
        "part": part,
        "block": block,
        "first_doc": docs[0],
        "last_doc": docs[-1],
        "n_ids": len(ids),
        "vocabulary": vocabulary,
        "doc_ids": np.array(docs, np.int64).tobytes(),
        "offsets": np.concatenate([[0], np.flatnonzero(last) + 1]).astype(np.int64).tobytes(),
        "lengths": lengths.tobytes(),
        "rules": rules.tobytes(),
        "rounds": sizes.tobytes(),
        "expanded": np.diff(grammar.at)[vocabulary:].astype(np.uint32).tobytes(),
        "sequence": sequence.astype("<u4").tobytes(),
    }


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, partitions: int) -> None:
    """Encode every text, append ``end_id`` and write shards in ascending ``doc_id`` order to ``path``.

    NULL and empty texts have ``end_id`` alone.  Rows with the same ``doc_id`` are all kept, next to
    each other; a NULL ``doc_id`` comes first.  A document is never split over shards.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, block = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        vocabulary = max(words.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
        docs, ids, lengths = [], np.zeros(0, "<u4"), np.zeros(0, np.int64)
        for batch in text_blocks(batches, 1):
            more, sizes = words.encode(batch.column(1))
            docs += batch.column(0).to_pylist()
            ids = np.concatenate([ids, np.insert(more, np.cumsum(sizes), end_id)])
            lengths = np.concatenate([lengths, sizes + 1])
            while len(ids) >= SHARD_IDS:
                ends = np.cumsum(lengths)
                n = int(np.searchsorted(ends, SHARD_IDS)) + 1
                yield pa.RecordBatch.from_pylist([_shard(part, block, docs[:n], ids[: ends[n - 1]], lengths[:n], vocabulary)])
                block, docs, ids, lengths = block + 1, docs[n:], ids[ends[n - 1] :], lengths[n:]
        if docs:
            yield pa.RecordBatch.from_pylist([_shard(part, block, docs, ids, lengths, vocabulary)])

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches):
            columns = [batch.column(0).cast(pa.int32()), batch.column(1).cast(pa.int32()), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    (
        documents.select("doc_id", "text")
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(typed, SHARD_SCHEMA)
        .write.parquet(path)
    )


def read_token_files(shards: DataFrame) -> DataFrame:
    """Decode every document of the shards in ``shards``.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sequence, offsets = np.frombuffer(row["sequence"], "<u4"), np.frombuffer(row["offsets"], np.int64)
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
                grammar = Grammar(rules, np.frombuffer(row["rounds"], np.int64), row["vocabulary"])
                ids = grammar.expand(sequence).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(grammar.lengths(sequence))])[offsets]
                view = memoryview(ids.tobytes())
                docs = np.frombuffer(row["doc_ids"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, mask=docs == NO_ID),
                        pa.array(ends[:-1] + row["before"]),
                        pa.array(np.diff(ends)),
                        pa.array([zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    order = W.orderBy("part", "block").rowsBetween(W.unboundedPreceding, -1)
    places = shards.select("part", "block", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))
    return (
        shards.join(places, ["part", "block"])
        .select("sequence", "offsets", "rules", "rounds", "vocabulary", "doc_ids", "before")
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def read_documents(shards: DataFrame, doc_ids: list[int]) -> DataFrame:
    """Token ids of the named documents: ``doc_id`` and ``ids``, a row for each row that was written.

    Only shards whose range of ids holds a named document are read, and in them only the
    parts of the sequence that belong to one are expanded.  Unknown ids give no row.
    """
    wanted = np.unique(np.array(doc_ids, np.int64))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, offsets = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["offsets"], np.int64)
                sequence, rules = np.frombuffer(row["sequence"], "<u4"), np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
                for k in np.flatnonzero(np.isin(docs, wanted)).tolist():
                    ids = expand_part(sequence[offsets[k] : offsets[k + 1]], rules, row["vocabulary"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[k : k + 1]), pa.array([ids.astype(np.int32)], pa.list_(pa.int32()))], ["doc_id", "ids"]
                    )

    holds = reduce(or_, (F.lit(x).between(F.col("first_doc"), F.col("last_doc")) for x in wanted.tolist()), F.lit(False))
    columns = ("doc_ids", "offsets", "sequence", "rules", "vocabulary")
    return shards.where(holds).select(*columns).mapInArrow(decode, "doc_id long, ids array<int>")
