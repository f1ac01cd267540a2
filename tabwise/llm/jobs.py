"""Jobs over the corpus tables of a folder: ``documents``, ``labels``, ``pages`` and ``benchmark``.

Each takes a session and the folder.  The tokenizer file comes from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm import (
    bpe, grammar, infill, leaks, near_copies, pages, quality, repeats, shards, suffix_tree, tokens, toxicity, whitening,
)
from tabwise.llm.packed import bucket_count
from tabwise.runtime import fresh_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _share(parts: int) -> Column:
    """A steady share of the documents, by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, and where."""
    return leaks.leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a language model that one document in seven is kept from."""
    held_out = (_share(7) == 2).alias("held_out")
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", held_out)
    return suffix_tree.scored(documents).select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_on_labels(documents, _table(spark, data_dir, "labels").where(_share(3) != 1))
    return toxicity.scored(documents, model).select("doc_id", (_share(3) == 1).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_text(_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    found = repeats.repeated_bytes(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each context limit would keep and cut of the corpus."""
    return tokens.length_histogram(_table(spark, data_dir, "documents"), tokenizer_path())


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, and list what they hold for each document."""
    folder = fresh_folder(spark, "token-files")
    documents = _table(spark, data_dir, "documents")
    grammar.write_token_files(documents, folder, tokenizer_path(), END_OF_DOCUMENT, bucket_count(spark))
    return grammar.read_token_files(spark.read.parquet(folder))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.encoded_documents(_table(spark, data_dir, "documents"), tokenizer_path())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind it."""
    return quality.judged(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the leading components of all, one row for each component."""
    vectors = whitening.on_grid(_table(spark, data_dir, "embeddings").select("vec_id", "embedding")).select("vec_id", "grid")
    model = whitening.fit_whitening(vectors)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (
        whitening.whitened(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
            "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
        )
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of both forms."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return infill.rearranged(documents).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restored(), 256).alias("restored_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents dealt to 24 shards of nearly equal size, in the order of their ids."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return shards.balanced_shards(documents, 24).select(
        "doc_id", shards.text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
