"""Toxicity of texts by compression: which of two dictionaries shortens a passage more.

Texts are turned into word codes of eight bytes, so that a dictionary matches whole words in any
language and never parts of them.  One zstandard dictionary holds what marks labelled toxic texts,
the other what is common in ordinary ones.  A window of words that the toxic dictionary compresses
further speaks for toxicity; thresholds calibrated on labelled texts turn these gains into a score
between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabwise.llm.memory import release
from tabwise.llm.words import BLOCK_BYTES, words_of
from tabwise.runtime import fresh_folder

#: most labelled texts of each class that a model is fitted on, chosen by hash of their id
SAMPLE_PER_CLASS = 2_000

WINDOW_WORDS = 16
#: ends each window, since data that hardly shrinks is stored as it is and would hide a single match
COMPRESSIBLE = bytes(32)
#: most words of each dictionary
TOXIC_WORDS, ORDINARY_WORDS = 2_000, 500
#: A word marks toxic text when it is in this many of the sampled toxic texts, this many times as
#: common there as in ordinary ones, and a log-likelihood ratio test rejects chance at this value.
LEAST_TEXTS, LEAST_RATIO, LEAST_SURPRISE = 3, 4, 12
#: shares of ordinary windows that may stay within the threshold; the labelled texts decide
CLEAN_WINDOWS = (0.5, 0.9, 0.99, 0.999)
TOXIC_FROM = 0.7

#: lower-cases ASCII letters and makes spaces of the other ASCII characters
_LETTERS = bytes(ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)) + bytes(range(128, 256))


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the gain above which a window counts, and the score's weights.

    The default, a model without examples, scores every text 0.
    """

    toxic: bytes = b""
    ordinary: bytes = b""
    threshold: float = 0.0
    weights: tuple[float, ...] = (-1000.0, 0.0, 0.0, 0.0)


def word_codes(texts: list[bytes]) -> list[np.ndarray]:
    """The codes of each text's words, in order.

    Long texts are taken in pieces that end between words, so memory doesn't follow their length.
    """
    found: list[list[np.ndarray]] = [[] for _ in texts]
    owners, pieces, size = [], [], 0

    def flush() -> None:
        words, first = words_of(pieces)
        for owner, a, b in zip(owners, first[:-1].tolist(), first[1:].tolist(), strict=True):
            found[owner].append(words[a:b])
        owners.clear()
        pieces.clear()

    for k, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = start + BLOCK_BYTES
            if end < len(text):
                end = next((i for i in range(end, len(text)) if _LETTERS[text[i]] == 32), len(text))
            owners.append(k)
            pieces.append(text[start:end].translate(_LETTERS))
            size, start = size + end - start, end
            if size >= BLOCK_BYTES:
                flush()
                size = 0
    if pieces:
        flush()
    return [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in found]


class _Gains:
    def __init__(self, toxic: bytes, ordinary: bytes):
        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            data = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters(
                window_log=15, hash_log=13, chain_log=13, search_log=4, target_length=64, min_match=6,
                strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_dict_id=0, write_checksum=0,
            )
            return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)

        self.toxic, self.ordinary = compressor(toxic).compress, compressor(ordinary).compress

    def of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes that windows save with the toxic dictionary over the ordinary one, and how many save each."""
        data, toxic, ordinary, size = codes.tobytes(), self.toxic, self.ordinary, 8 * WINDOW_WORDS
        windows = (data[i : i + size] + COMPRESSIBLE for i in range(0, max(1, len(data)), size))
        return np.unique([len(ordinary(x)) - len(toxic(x)) for x in windows], return_counts=True)


def _signs(gains: np.ndarray, counts: np.ndarray, threshold: float) -> np.ndarray:
    """A constant, the gain above the threshold in all, per window and at most."""
    above = np.maximum(gains - threshold, 0)
    total = float(above @ counts)
    return np.array([1, np.log1p(total), np.log1p(10 * total / counts.sum()), np.log1p(above.max())])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def _fit_weights(signs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    weights = np.zeros(signs.shape[1])
    held = np.diag([0.0, *[0.1] * (len(weights) - 1)])  # keeps the weights of separable texts finite
    for _ in range(100):  # Newton steps of a logistic regression
        p = _logistic(signs @ weights)
        hessian = (signs * (p * (1 - p) + 1e-9)[:, None]).T @ signs + held
        step = np.linalg.solve(hessian, signs.T @ (toxic - p) - held @ weights)
        weights += step
        if abs(step).max() < 1e-9:
            break
    return weights


def _surprise(toxic: Column, ordinary: Column, n_toxic: int, n_ordinary: int) -> Column:
    """Log-likelihood ratio of a word that is in so many texts of each class being equally common in both."""
    share = (toxic + ordinary) / (n_toxic + n_ordinary)
    cells = ((toxic, n_toxic * share), (n_toxic - toxic, n_toxic * (1 - share)),
             (ordinary, n_ordinary * share), (n_ordinary - ordinary, n_ordinary * (1 - share)))
    return 2 * sum(F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0) for seen, expected in cells)


def _dictionaries(counts: DataFrame, halves: tuple[int, ...], texts: dict[tuple[int, int], int]) -> tuple[bytes, bytes]:
    """Both dictionaries from the texts of some halves; what is most telling stands nearest to the text."""
    toxic, ordinary = (sum(F.col(f"texts_{kind}_{half}") for half in halves) for kind in (1, 0))
    n_toxic, n_ordinary = (sum(texts.get((kind, half), 0) for half in halves) for kind in (1, 0))
    if not n_toxic or not n_ordinary:
        return b"", b""
    surprise = _surprise(F.col("toxic"), F.col("ordinary"), n_toxic, n_ordinary)
    rows = counts.select("code", toxic.alias("toxic"), ordinary.alias("ordinary")).withColumn("surprise", surprise)
    marks = (
        (F.col("toxic") >= LEAST_TEXTS)
        & (F.col("toxic") / n_toxic >= LEAST_RATIO * (F.col("ordinary") + 0.5) / n_ordinary)
        & (F.col("surprise") > LEAST_SURPRISE)
    )
    chosen = rows.where(marks).orderBy(F.desc("surprise"), "code").limit(TOXIC_WORDS)
    common = rows.where(~marks & (F.col("ordinary") > 0)).orderBy(F.desc("ordinary"), "code").limit(ORDINARY_WORDS)
    marked, plain = (np.array([r.code for r in x.select("code").collect()][::-1], np.int64).tobytes() for x in (chosen, common))
    # toxic texts are mostly ordinary words too; with the same ones at its end, the toxic
    # dictionary differs by the marks of toxic text alone
    return marked + plain, plain


def _texts_of(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with the word codes of their texts."""
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            rows = batch.slice(k, 256)
            yield rows, word_codes([x or b"" for x in rows.column(column).cast(pa.binary()).to_pylist()])


def _sampled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``toxic`` and ``half`` of at most ``SAMPLE_PER_CLASS`` labelled documents of each class, stored."""
    marks = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").distinct()
    order = F.xxhash64("doc_id")
    chosen = [marks.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(SAMPLE_PER_CLASS) for kind in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # at most two times SAMPLE_PER_CLASS ids
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int")
    rows = documents.select("doc_id", "text").where("text is not null").join(sample, "doc_id")
    folder = fresh_folder(documents.sparkSession, "labelled-texts")
    rows.select("text", F.col("toxic").cast("int").alias("toxic"), half.alias("half")).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``toxic``) marks.

    At most ``SAMPLE_PER_CLASS`` texts of each class are used, those with the smallest hash of
    their id, whatever the size of the tables, and each as a whole.  Rows without id, label or text
    are left out; a document that is labelled both ways counts in both classes.  Without texts of
    both classes the model scores every text 0.

    Dictionaries of one half of the texts calibrate the score on the other half, since words gain
    more on the texts that they were chosen from.  Texts are read in tasks; only the chosen words and
    the gains of each text come back.
    """
    spark, sample = documents.sparkSession, _sampled(documents, labels)
    texts = {(r.toxic, r.half): r["count"] for r in sample.groupBy("toxic", "half").count().collect()}
    if {kind for kind, _ in texts} != {0, 1}:
        return ToxicityModel()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes in _texts_of(batches, 0):
            sets = [np.unique(x.view(np.int64)) for x in codes]
            ends = np.cumsum([0, *map(len, sets)])
            lists = pa.LargeListArray.from_arrays(ends, pa.array(np.concatenate(sets))).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column(1), rows.column(2), lists], ["toxic", "half", "codes"])

    groups = [(kind, half) for kind in (0, 1) for half in (0, 1)]
    counts = (
        sample.mapInArrow(words, "toxic int, half int, codes array<long>")
        .select("toxic", "half", F.explode("codes").alias("code"))
        .groupBy("code")
        .agg(*[F.count_if((F.col("toxic") == k) & (F.col("half") == h)).alias(f"texts_{k}_{h}") for k, h in groups])
    )
    folder = fresh_folder(spark, "labelled-words")
    counts.write.parquet(folder)
    counts = spark.read.parquet(folder)
    other_half = [_dictionaries(counts, (1 - half,), texts) for half in (0, 1)]

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = [_Gains(*x) for x in other_half]
        for rows, codes in _texts_of(batches, 0):
            found = [gains[half].of(x) for half, x in zip(rows.column(2).to_pylist(), codes, strict=True)]
            columns = [pa.array([x[k].tolist() for x in found], pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([rows.column(1), *columns], ["toxic", "gains", "windows"])

    seen = sample.mapInArrow(calibrate, "toxic int, gains array<long>, windows array<long>").collect()
    seen = sorted((r.toxic, r.gains, r.windows) for r in seen)
    toxic = np.array([x[0] for x in seen])
    profiles = [(np.array(gains), np.array(windows)) for _, gains, windows in seen]
    clean = [x for x, kind in zip(profiles, toxic, strict=True) if not kind]
    gains, windows = (np.concatenate([x[k] for x in clean]) for k in (0, 1))
    order = np.argsort(gains)
    reached = np.searchsorted(np.cumsum(windows[order]), np.array(CLEAN_WINDOWS) * windows.sum())
    fits = []
    for threshold in np.unique(gains[order][reached]).tolist():
        signs = np.stack([_signs(*x, threshold) for x in profiles])
        weights = _fit_weights(signs, toxic)
        likelihood = np.log(np.where(toxic, p := _logistic(signs @ weights), 1 - p) + 1e-300).sum()
        fits.append((likelihood, -threshold, weights.tolist()))
    _, threshold, weights = max(fits)
    return ToxicityModel(*_dictionaries(counts, (0, 1), texts), float(-threshold), tuple(weights))


def scored(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_FROM``) added.

    Whole texts are scored; NULL texts count as empty, which hold no sign of toxicity.  Columns of
    the same names are replaced.  Only ``text`` enters the score.
    """
    kept = documents.drop("score", "predicted")
    place = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        gains, weights = _Gains(model.toxic, model.ordinary), np.array(model.weights)
        for rows, codes in _texts_of(batches, place):
            scores = _logistic(np.array([_signs(*gains.of(x), model.threshold) @ weights for x in codes]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], [*rows.schema.names, "score"])

    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])
    return kept.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
