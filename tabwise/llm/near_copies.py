"""Near copies by the Jaccard similarity of word shingles, exact for a corpus of any size.

A prefix join: two sets as similar as ``PERCENT`` share one of their rarest shingles, those of the
prefix.  A text whose shingles are mostly its own is out at once, so only texts that are made of
shared shingles go on.

1. Texts with the same set are one member.  Each shingle's frequency is counted over all members,
   and the prefixes follow from it.
2. Members with the same prefix and size form a group, and groups that share a prefix shingle come
   into one block.
3. Blocks are expanded to their members and verified in parts of bounded size.  A part gives back
   links that connect what it found similar, not every pair.  In a block of several parts, each part
   is first compared with a few hubs, members with few shingles of their own.  That joins most copies
   of one text, and pairs that are joined already need no comparison.
4. What the hubs left apart is compared with the rest of its block, unless sizes and shared shingles
   rule out every partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwise.llm.components import components
from tabwise.llm.memory import release
from tabwise.llm.packed import bucket_count, buckets_of, pack, runs, schema, unpack
from tabwise.llm.words import blocks, mix, shingle_sets
from tabwise.runtime import fresh_folder

SHINGLE_WORDS = 5
PERCENT = 80
#: texts of so many bytes are searched for equal sets within a task before any are sent on
TASK_BYTES = 8 << 20
#: members compared with each other at once
PART_MEMBERS = 512
#: members of a large block that all others are compared with first
HUBS = 128
_COLUMNS_AT_ONCE = 8192


def _signature(shingles: np.ndarray) -> tuple[int, int]:
    return int(shingles.sum(dtype=np.uint64)), int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    for ids, texts in blocks(batches):
        sets = list(shingle_sets(texts, SHINGLE_WORDS))
        marks = np.array([_signature(x) for x in sets], np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(x) for x in sets], pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1])],
            ["doc_id", "n_shingles", "mark_a", "mark_b"],
        )


def _send_shingles(count: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        members: dict[tuple[int, ...], tuple[int, np.ndarray]] = {}
        size = 0
        for ids, texts in blocks(batches):
            for doc, shingles in zip(ids, shingle_sets(texts, SHINGLE_WORDS), strict=True):
                if len(shingles) and doc is not None:
                    members.setdefault((len(shingles), *_signature(shingles)), (doc, shingles))
            size += sum(map(len, texts))
            if size >= TASK_BYTES:
                yield flushed(members)
                members, size = {}, 0
        if members:
            yield flushed(members)

    def flushed(members: dict) -> pa.RecordBatch:
        docs, sets = zip(*members.values(), strict=True) if members else ((), ())
        sizes, hashes = np.array([len(x) for x in sets], np.int32), np.concatenate([*sets, np.zeros(0, np.uint64)])
        return pack(
            buckets_of(hashes, count),
            docs=np.repeat(np.array(docs, np.int64), sizes),
            sizes=np.repeat(sizes, sizes),
            hashes=hashes,
        )

    return send


def _shared(count: int):
    """Shingles that several members have, with their frequency, sent to the members' buckets."""

    def find(table: pa.Table) -> pa.Table:
        release()
        docs, sizes, hashes = unpack(table, docs=np.int64, sizes=np.int32, hashes=np.uint64)
        order = np.argsort(hashes)
        times = np.diff(runs(hashes[order]))
        times = np.repeat(times, times)
        order, times = order[times > 1], times[times > 1]
        packed = pack(
            buckets_of(docs[order], count), docs=docs[order], sizes=sizes[order], hashes=hashes[order], times=times.astype(np.int32)
        )
        return pa.Table.from_batches([packed])

    return find


def least_overlap(size: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set of ``size`` shares at least with any set similar to it."""
    return -(-PERCENT * size // 100)


def _prefixes(table: pa.Table) -> pa.Table:
    release()
    docs, sizes, hashes, times = unpack(table, docs=np.int64, sizes=np.int32, hashes=np.uint64, times=np.int32)
    order = np.argsort(docs, kind="stable")
    cuts, rows = runs(docs[order]), []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        size = int(sizes[order[a]])
        if b - a >= least_overlap(size):
            own = order[a:b]
            # shingles of this member alone come first in its prefix and meet no other
            length = size - least_overlap(size) + 1 - (size - len(own))
            rare = own[np.lexsort([hashes[own], times[own]])[:length]]
            rows.append((int(docs[own[0]]), size, hashes[own].tobytes(), np.sort(hashes[rare]).tobytes()))
    ids, sizes, sets, prefixes = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.table(
        {"id": pa.array(ids, pa.int64()), "size": pa.array(sizes, pa.int64()), "shingles": pa.array(sets, pa.binary()), "prefix": pa.array(prefixes, pa.binary())}
    )


def _send_prefixes(count: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [np.frombuffer(x, np.uint64) for x in batch.column(1).to_pylist()]
            hashes = np.concatenate([*prefixes, np.zeros(0, np.uint64)])
            groups = np.repeat(batch.column(0).to_numpy(), [len(x) for x in prefixes])
            yield pack(buckets_of(hashes, count), groups=groups, hashes=hashes)

    return send


def _meet(table: pa.Table) -> pa.Table:
    """Links from every group with a prefix shingle to the least group that has it."""
    groups, hashes = unpack(table, groups=np.int64, hashes=np.uint64)
    order = np.lexsort([groups, hashes])
    groups, cuts = groups[order], runs(hashes[order])
    links = np.stack([groups, np.repeat(groups[cuts[:-1]], np.diff(cuts))], 1) if len(groups) else np.zeros((0, 2), np.int64)
    links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def similar(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Matrix of the pairs of sets whose intersection is ``PERCENT`` of their union or more.

    ``sets`` may lack shingles that no other set has; ``sizes`` counts them.
    """
    n, lengths = len(sets), [len(x) for x in sets]
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), lengths)
    met = times[column] > 1
    row, column = row[met], np.unique(column[met], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + _COLUMNS_AT_ONCE])
        part = np.zeros((n, min(_COLUMNS_AT_ONCE, int(column[-1]) + 1 - first)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        both += part @ part.T
    union = sizes[:, None] + sizes[None, :] - both
    return 100 * both.astype(np.float64) >= PERCENT * union.astype(np.float64)


def _verify(table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    links = similar([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], table["size"].to_numpy())
    np.fill_diagonal(links, True)
    labels = ids
    while True:  # the least id that each member reaches
        lower = np.where(links, labels[None, :], np.iinfo(np.int64).max).min(1)
        if (lower == labels).all():
            break
        labels = lower
    found = labels != ids
    return pa.table({"a": ids[found], "b": labels[found]})


def _with_hubs(blocked: DataFrame, parts: DataFrame) -> DataFrame:
    """Members dealt to the parts of their block, with the hubs of a large block in each of its parts."""
    dealt = blocked.join(parts, "block").withColumn("i", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    # any of the members with the fewest shingles of their own, so that every text with many copies has hubs
    own_share = F.floor(20 * (F.col("size") - F.col("met")) / F.col("size"))
    order = Window.partitionBy("block").orderBy(own_share, F.xxhash64("id"), "id")
    ranked = dealt.where("parts > 1").select("block", "id", "size", "met").withColumn("place", F.row_number().over(order))
    hubs = ranked.where(F.col("place") <= HUBS).select("id", F.lit(True).alias("hub"))
    everywhere = F.when(F.col("hub"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("i"))
    return dealt.join(hubs, "id", "left").withColumn("i", F.explode(everywhere)).select("id", "size", "shingles", "block", "i")


def _left_apart(members: DataFrame) -> DataFrame:
    """Members that may still link to another class of their block, dealt to pairs of parts.

    ``members`` needs ``id``, ``size``, ``shingles``, ``met``, ``block`` and ``class``.  Members of the largest
    class of a block are compared with the others only, not with each other.
    """
    classes = members.groupBy("block", "class").agg(F.count("*").alias("n"))
    main = classes.groupBy("block").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count("*").alias("classes"))
    apart = members.join(main.where("classes > 1"), "block").withColumn("rest", F.col("class") != F.col("main"))
    # sets of sizes a and b are similar only if a + b is at most this for the shingles that either can share
    reach = F.floor((100 + PERCENT) * F.col("met") / PERCENT) - F.col("size")
    apart = apart.withColumn("reach", reach)
    sizes = apart.groupBy("block", F.col("size").alias("other_size")).agg(
        F.max("reach").alias("other_reach"), F.min("class").alias("low"), F.max("class").alias("high"), F.max("rest").alias("any_rest")
    )
    fits = (
        (apart["block"] == sizes["block"]) & (F.col("other_size") <= F.col("reach")) & (F.col("size") <= F.col("other_reach"))
        & ((F.col("low") != F.col("class")) | (F.col("high") != F.col("class"))) & (F.col("rest") | F.col("any_rest"))
    )
    apart = apart.join(sizes, fits, "left_semi")
    share = [F.ceil(F.count(F.when(rows, 1)) / PART_MEMBERS).cast("int") for rows in (F.col("rest"), ~F.col("rest"))]
    parts = apart.groupBy("block").agg(share[0].alias("rest_parts"), share[1].alias("main_parts")).where("rest_parts > 0")
    place = F.xxhash64("id")
    own = F.when(F.col("rest"), F.pmod(place, F.col("rest_parts"))).otherwise(F.col("rest_parts") + F.pmod(place, F.col("main_parts")))
    last = F.col("rest_parts") + F.when(F.col("rest"), F.col("main_parts")).otherwise(0) - 1
    return (
        apart.join(parts, "block")
        .withColumn("own", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .where("own != other or rest_parts + main_parts = 1")
        .select("id", "size", "shingles", "block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )


def near_copies(documents: DataFrame) -> DataFrame:
    """The group of near copies of every document.

    ``documents`` needs ``doc_id`` and ``text``.  Two texts are linked when the sets of their
    five-word shingles (ASCII letters lower-cased) have a Jaccard similarity of 0.8 or more; a shorter
    text is one shingle, and a text without words has none and no links.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the least id that links lead to, its own included.  A NULL id
    stays alone, with a NULL component; rows that repeat an id are kept.
    """
    spark, count = documents.sparkSession, bucket_count(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    marks = ["n_shingles", "mark_a", "mark_b"]

    def stored(frame: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "near-copies")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    sizes = stored(texts.mapInArrow(_sizes, "doc_id long, n_shingles long, mark_a long, mark_b long"))
    equal = sizes.where("n_shingles > 0").groupBy(marks).agg(F.min("doc_id").alias("member"))
    shared = ("docs", "sizes", "hashes", "times")
    candidates = (
        texts.mapInArrow(_send_shingles(count), schema("docs", "sizes", "hashes"))
        .groupBy("bucket")
        .applyInArrow(_shared(count), schema(*shared))
        .groupBy("bucket")
        .applyInArrow(_prefixes, "id long, size long, shingles binary, prefix binary")
    )
    candidates = stored(candidates)
    named = candidates.join(sizes.select(F.col("doc_id").alias("id"), *marks), "id").join(equal, marks)
    members = stored(
        named.select(F.col("member").alias("id"), "size", "shingles", "prefix").dropDuplicates(["id"])
    )
    groups = members.groupBy("size", "prefix").agg(F.min("id").alias("group"))
    links = (
        groups.select("group", "prefix")
        .mapInArrow(_send_prefixes(count), schema("groups", "hashes"))
        .groupBy("bucket")
        .applyInArrow(_meet, "a long, b long")
    )
    # groups of several members form a block even when no other group meets them
    grouped = members.join(groups, ["size", "prefix"]).select("id", "size", "shingles", "group")
    blocked = stored(
        grouped.join(components(links).withColumnRenamed("node", "group"), "group", "left").select(
            "id", "size", "shingles", F.expr("length(shingles) / 8").cast("long").alias("met"), F.coalesce("component", "group").alias("block")
        )
    )
    parts = blocked.groupBy("block").agg(F.ceil(F.count("*") / PART_MEMBERS).cast("int").alias("parts"), F.count("*").alias("n"))
    parts = stored(parts.where("n > 1").select("block", "parts"))
    found = components(_with_hubs(blocked, parts).groupBy("block", "i").applyInArrow(_verify, "a long, b long"))
    large = parts.where("parts > 1")
    if not large.isEmpty():
        known = found.withColumnRenamed("node", "id")
        members = blocked.join(large, "block").join(known, "id", "left").withColumn("class", F.coalesce("component", "id"))
        more = _left_apart(members).groupBy("block", "i", "j").applyInArrow(_verify, "a long, b long")
        found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more))
    classes = equal.join(found.withColumnRenamed("node", "member"), "member", "left").select(
        *marks, F.coalesce("component", "member").alias("class")
    )
    return sizes.join(classes, marks, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("component_id")
    )
