"""Scoring texts with a probabilistic suffix tree over words.

The tree predicts each token from the longest kept context that ends just before it.  A context of
up to ``DEPTH`` words is kept when the tokens after it differ enough from those after the next
shorter context.  Its probabilities are smoothed with those of the shorter one; at the root stand
single tokens, with the share of rare words set aside for all unknown ones together.

Every sequence of tokens counts from ``LEAST_COUNT`` occurrences on, however large the training
side is, so the tree grows with it and stays in distributed tables.  Each sequence has one value:
what its last token gains over the prediction of the next shorter context, and what it leaves to
that context as a context itself.  The values of all sequences in a text add up to its score, so
the texts meet the tables in one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.llm.memory import release
from tabwise.llm.packed import bucket_count, buckets_of, pack, runs, schema, unpack
from tabwise.llm.words import blocks, mix, words_of
from tabwise.runtime import passing_tables, shuffles_removed, stored

DEPTH = 3
#: a context, and a token after a context, counts from so many occurrences on
LEAST_COUNT = 5
#: likelihood (in nats) that a context must add for each token it predicts anew
LEAST_DIVERGENCE = 3.0
#: weight of the shorter context among the counts of a context
SMOOTHING = 5.0
#: taken from the count of each known token for the unknown ones
DISCOUNT = 0.5
#: sequences with this share of all tokens are looked up in each task instead of in the shuffle
COMMON_SHARE = 1e-6

COUNT_BLOCK = 3 << 20
#: sequences that a task looks up together
LOOKUPS_AT_ONCE = 1 << 19
_FACTOR = 0xA0761D6478BD642F
#: hash of the token that ends each text
_END = 0
_FILTER_BITS, _BITMAP_BITS = 27, 15
_FILTER_SHIFTS = (64 - _FILTER_BITS, 64 - 2 * _FILTER_BITS)
#: stands for a NULL id
NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Filter:
    """Tells most absent sequences from those of a table, to send fewer; it never misses a present one."""

    bits: np.ndarray
    #: how far each of its slots is shifted in a sequence's hash
    shifts: tuple[int, ...]

    @classmethod
    def of(cls, table: DataFrame) -> Filter:
        # a second slot makes false hits much rarer, unless the table fills most of the slots
        shifts = _FILTER_SHIFTS if table.count() < 1 << (_FILTER_BITS - 1) else _FILTER_SHIFTS[:1]
        mask = F.lit((1 << _FILTER_BITS) - 1)
        slots = table.select(F.explode(F.array(*(F.shiftrightunsigned("sequence", x).bitwiseAND(mask) for x in shifts))).alias("slot"))
        part, place = F.shiftright("slot", _BITMAP_BITS), F.col("slot").bitwiseAND(F.lit((1 << _BITMAP_BITS) - 1))
        # one bitmap of 16 MB in all, whatever the size of the table
        found = slots.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("bits")).toArrow()
        bits = np.zeros((1 << (_FILTER_BITS - _BITMAP_BITS), 1 << (_BITMAP_BITS - 3)), np.uint8)
        for k, x in zip(found["part"].to_pylist(), found["bits"], strict=True):
            bits[k] = np.frombuffer(x.as_buffer(), np.uint8)
        return cls(bits.ravel(), shifts)

    def may_hold(self, sequences: np.ndarray) -> np.ndarray:
        held = np.ones(len(sequences), bool)
        for shift in self.shifts:
            slot = sequences[held] >> np.uint64(shift) & np.uint64((1 << _FILTER_BITS) - 1)
            held[held] = (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return held


def _find(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.full(len(values), -1)
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[place] == values, place, -1)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and the end of each text, and the number of the text of each."""
    hashes, first = words_of(texts)
    number = np.arange(len(texts))
    return np.insert(hashes, first[1:], _END), np.repeat(number, np.diff(first) + 1)


def _longer(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hashes of sequences by those of the same without their last and without their first token."""
    return mix(context * np.uint64(_FACTOR) + shorter)


def _within(of: np.ndarray, size: int) -> np.ndarray:
    """Which of all sequences of ``size`` tokens lie within one text."""
    return of[size - 1 :] == of[: max(0, len(of) - size + 1)]


def _token_counts(texts: DataFrame) -> DataFrame:
    """``sequence`` (a single token) and ``n`` of every token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for _, block in blocks(batches, COUNT_BLOCK):
            hashes, n = np.unique(_tokens(block)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["sequence", "n"])

    return texts.mapInArrow(count, "sequence long, n long").groupBy("sequence").agg(F.sum("n").alias("n"))


def _sequence_counts(texts: DataFrame, size: int, parts: Filter) -> DataFrame:
    """``n`` of every sequence of ``size`` tokens from ``LEAST_COUNT`` on.

    ``context`` is the sequence without its last token and ``shorter`` without its first; both occur
    at least as often, so only sequences whose two ``parts`` do are sent.
    """
    count = bucket_count(texts.sparkSession)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for _, block in blocks(batches, COUNT_BLOCK):
            keys, of = _tokens(block)
            for _ in range(size - 2):
                keys = _longer(keys[:-1], keys[1:])
            often = parts.may_hold(keys)
            chosen = _within(of, size) & often[:-1] & often[1:]
            context, shorter = keys[:-1][chosen], keys[1:][chosen]
            _, first, n = np.unique(_longer(context, shorter), return_index=True, return_counts=True)
            order = np.argsort(context[first])  # equal contexts in a row compress well
            first = first[order]
            context, shorter = context[first], shorter[first]
            buckets = buckets_of(_longer(context, shorter), count)
            yield pack(buckets, context=context, shorter=shorter, times=n[order].astype(np.int32))

    def total(table: pa.Table) -> pa.Table:
        release()
        context, shorter, times = unpack(table, context=np.uint64, shorter=np.uint64, times=np.int32)
        keys = _longer(context, shorter)
        order = np.argsort(keys)
        keys = keys[order]
        cuts = runs(keys)
        sums = np.add.reduceat(times[order], cuts[:-1], dtype=np.int64) if len(keys) else np.zeros(0, np.int64)
        often = sums >= LEAST_COUNT
        first = order[cuts[:-1][often]]
        columns = {"sequence": keys[cuts[:-1][often]], "context": context[first], "shorter": shorter[first]}
        return pa.table({**{k: x.view(np.int64) for k, x in columns.items()}, "n": sums[often]})

    packed = texts.mapInArrow(sent, schema("context", "shorter", "times"))
    return packed.groupBy("bucket").applyInArrow(total, "sequence long, context long, shorter long, n long")


def _level(counts: DataFrame, known: DataFrame) -> DataFrame:
    """The tree's prediction of the last token of each sequence.

    ``known`` has ``n`` and ``chance`` (log10 probability of the last token) of the sequences one
    token shorter.  Adds ``chance``, and for kept contexts ``rest``: the log10 factor by which other
    tokens differ from what the shorter context predicts.  ``gain`` is what a sequence changes in
    the score of a text that has the context.
    """
    rows = counts.join(known.select(F.col("sequence").alias("shorter"), F.col("chance").alias("before")), "shorter").join(
        known.select(F.col("sequence").alias("context"), F.col("n").alias("times")), "context"
    )
    before = F.pow(F.lit(10.0), F.col("before"))
    rows = rows.withColumn("own", (F.col("n") + SMOOTHING * before) / (F.col("times") + SMOOTHING))
    left, free = (F.greatest(1 - F.sum(x), F.lit(1e-9)) for x in (F.col("own"), before))
    added = F.sum(F.col("n") * F.log(F.col("n") / F.col("times") / before))
    contexts = rows.groupBy("context").agg(
        F.log10(left / free).alias("rest"), (added >= LEAST_DIVERGENCE * F.count("*")).alias("kept")
    )
    chance = F.when(F.col("rest").isNotNull(), F.log10("own")).otherwise(F.col("before"))
    return rows.join(contexts.where("kept").drop("kept"), "context", "left").select(
        "sequence", "context", "n", "rest", chance.alias("chance"), (chance - F.col("before") - F.col("rest")).alias("gain")
    )


def _values(texts: DataFrame, tokens: DataFrame, total: int) -> DataFrame:
    """``value`` of every single token and of every longer sequence that the tree uses.

    ``n`` counts single tokens and is 0 for longer sequences; ``times`` counts both.
    """
    root = F.log10((F.col("n") - DISCOUNT) / max(total, 1))
    parts = [tokens.select("sequence", "n", root.alias("value"), F.col("n").alias("times"))]
    known = tokens.where(F.col("n") >= LEAST_COUNT).select("sequence", "n", root.alias("chance"))
    none = F.lit(0).cast("long")
    with passing_tables(texts.sparkSession) as until_all:
        for size in range(2, DEPTH + 2):
            with passing_tables(texts.sparkSession) as until_next:
                counts = until_next(_sequence_counts(texts, size, Filter.of(known)), "sequence-counts")
                known = until_all(_level(counts, known), "suffix-tree")
            kept = known.where("rest is not null")
            parts.append(kept.select("sequence", none.alias("n"), F.col("gain").alias("value"), F.col("n").alias("times")))
            contexts = kept.groupBy("context").agg(F.first("rest").alias("value"))
            parts.append(contexts.select(F.col("context").alias("sequence"), none.alias("n"), "value", none.alias("times")))
        every = parts[0]
        for part in parts[1:]:
            every = every.unionAll(part)
        sums = [F.sum(x).alias(x) for x in ("n", "value")]
        # sequences used only as contexts have no count here, so they always go through the shuffle
        with shuffles_removed(texts.sparkSession):
            return stored(every.groupBy("sequence").agg(*sums, F.max("times").alias("times")), "sequence-values")


def scored(documents: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score every text with a tree and token counts learned from the rows that aren't held out.

    ``documents`` needs ``doc_id``, ``text`` and the boolean column ``held_out`` names; NULL there counts
    as false.  Each row is scored by itself, also when its id is NULL or repeats.  A text's tokens are its words, ASCII letters lower-cased, and one end.
    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens of the training side), ``train_tokens``,
    ``base_score`` (log10 probability by single token counts plus one) and ``score`` (by the tree).
    NULL and empty texts have the end alone.
    """
    trained = documents.where(~F.coalesce(F.col(held_out), F.lit(False))).select("doc_id", "text")
    with passing_tables(documents.sparkSession) as until_then:
        singles = until_then(_token_counts(trained), "token-counts")
        tokens, kinds = singles.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        values = _values(trained, singles, tokens)
    longer = Filter.of(values.where("n = 0"))
    # at most the inverse of the share for each length
    often = values.where(F.col("times") >= COMMON_SHARE * tokens).toArrow()
    common = often["sequence"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    common, common_n, common_value = common[order], often["n"].to_numpy()[order], often["value"].to_numpy()[order]
    count = bucket_count(documents.sparkSession)
    columns = ("docs", "turns", "asked", "own", "names", "sizes", "known", "base", "scores", "sequence", "times", "value")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for ids, texts in blocks(batches, COUNT_BLOCK):
            keys, of = _tokens(texts)
            docs, n = np.array([x["row"] for x in ids], np.int64), len(ids)
            names = np.array([NO_ID if x["doc_id"] is None else x["doc_id"] for x in ids], np.int64)
            own = {"own": docs, "names": names, "sizes": np.bincount(of, minlength=n), "known": np.zeros(n, np.int64)}
            own |= {"base": np.zeros(n), "scores": np.zeros(n)}
            asked, askers = [], []
            for size in range(1, DEPTH + 2):
                chosen = _within(of, size)
                if size > 1:
                    keys = _longer(keys[:-1], keys[1:])
                    chosen &= longer.may_hold(keys)
                key, text = keys[chosen], of[size - 1 :][chosen]
                place = _find(common, key)
                found = place >= 0
                asked.append(key[~found])
                askers.append(docs[text[~found]])
                add(own, text[found], common_n[place[found]], common_value[place[found]])
            yield filled(requests(np.concatenate(asked), np.concatenate(askers)))
            yield filled(pack(np.full(n, docs[0] % count, np.int32), **own))

    def requests(asked: np.ndarray, askers: np.ndarray) -> pa.RecordBatch:
        """What each bucket is asked, by text: the number of a text is sent once, with how many requests it has."""
        order = np.argsort(askers, kind="stable")
        asked, askers = asked[order], askers[order]
        buckets = buckets_of(asked, count)
        order = np.argsort(buckets.astype(np.uint16 if count <= 65536 else np.int32), kind="stable")
        asked, askers, buckets = asked[order], askers[order], buckets[order]
        cuts = runs(buckets, askers)
        first = cuts[:-1]
        by_text = pack(buckets[first], docs=askers[first], turns=np.diff(cuts).astype(np.int32))
        return by_text.append_column("asked", pack(buckets, asked=asked)["asked"])

    def add(sums: dict[str, np.ndarray], of: np.ndarray, times: np.ndarray, value: np.ndarray) -> None:
        size = len(sums["own"])
        sums["known"] += np.bincount(of, times > 0, size).astype(np.int64)
        sums["base"] += np.bincount(of, np.log10(times + 1.0), size)
        sums["scores"] += np.bincount(of, value, size)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, times, value = (x.to_numpy() for x in batch.columns)
            yield filled(pack(buckets_of(sequence.view(np.uint64), count), sequence=sequence, times=times, value=value))

    def filled(batch: pa.RecordBatch) -> pa.RecordBatch:
        have = dict(zip(batch.schema.names, batch.columns, strict=True))
        empty = pa.nulls(batch.num_rows, pa.binary())
        return pa.RecordBatch.from_arrays([have.get(x, empty) for x in ("bucket", *columns)], ["bucket", *columns])

    def looked_up(table: pa.Table) -> pa.Table:
        release()
        docs, turns, asked, own, names, sizes, known, base, scores, sequence, times, value = unpack(
            table, docs=np.int64, turns=np.int32, asked=np.uint64, own=np.int64, names=np.int64, sizes=np.int64, known=np.int64,
            base=np.float64, scores=np.float64, sequence=np.uint64, times=np.int64, value=np.float64,
        )
        order = np.argsort(sequence)
        sequence, times, value = sequence[order], times[order], value[order]
        distinct, docs = np.unique(docs), np.repeat(docs, turns)
        n = len(distinct)
        sums = {"own": distinct, "names": np.full(n, NO_ID), "sizes": np.zeros(n, np.int64), "known": np.zeros(n, np.int64)}
        sums |= {"base": np.zeros(n), "scores": np.zeros(n)}
        for k in range(0, len(asked), LOOKUPS_AT_ONCE):
            part = slice(k, k + LOOKUPS_AT_ONCE)
            place = _find(sequence, asked[part])
            found = place >= 0
            add(sums, np.searchsorted(distinct, docs[part][found]), times[place[found]], value[place[found]])
        before = {"own": own, "names": names, "sizes": sizes, "known": known, "base": base, "scores": scores}
        both = {k: np.concatenate([x, sums[k]]) for k, x in before.items()}
        return pa.Table.from_batches([pack(buckets_of(both["own"], count), **both)])

    def summed(table: pa.Table) -> pa.Table:
        release()
        own, names, sizes, known, base, scores = unpack(
            table, own=np.int64, names=np.int64, sizes=np.int64, known=np.int64, base=np.float64, scores=np.float64
        )
        docs, of = np.unique(own, return_inverse=True)
        counts = {k: np.bincount(of, x, len(docs)).astype(np.int64) for k, x in (("n_tokens", sizes), ("n_known", known))}
        sums = {k: np.bincount(of, x, len(docs)) for k, x in (("base", base), ("score", scores))}
        ids = np.full(len(docs), NO_ID)
        np.maximum.at(ids, of, names)
        return pa.table({"doc_id": pa.array(ids, mask=ids == NO_ID), **counts, **sums})

    rows = documents.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("id"), "text")
    packed = rows.mapInArrow(spread, schema(*columns))
    table = values.select("sequence", "n", "value").mapInArrow(listed, schema(*columns))
    unknown = math.log10(DISCOUNT * max(kinds, 1) / max(tokens, 1))
    return (
        packed.unionAll(table)
        .groupBy("bucket")
        .applyInArrow(looked_up, schema("own", "names", "sizes", "known", "base", "scores"))
        .groupBy("bucket")
        .applyInArrow(summed, "doc_id long, n_tokens long, n_known long, base double, score double")
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * math.log10(tokens + kinds + 1)).alias("base_score"),
            (F.col("score") + (F.col("n_tokens") - F.col("n_known")) * unknown).alias("score"),
        )
    )
