"""The operators applied to the tables of a folder.

Each job takes ``(spark, base_dir)`` and reads whole tables
``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import licenses, mixing, neighbors, packing, quality, repeats, secret_scan, sharding, simhash, token_files, toxicity
from tidewater.session import checkpoint_root, scratch_path
from tidewater.sources.tables import read_table

#: Documents whose labels no model sees.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text")


def secret_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan_secrets(documents(spark, base_dir))


def license_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document names or holds."""
    return licenses.scan_licenses(documents(spark, base_dir)).drop("spans")


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has, as digests."""
    kept = repeats.remove_repeats(documents(spark, base_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    return simhash.near_duplicates(documents(spark, base_dir))


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and a verdict for every document."""
    return quality.judge_quality(documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "p_good")


def mixing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    checkpoint_root(spark)
    sizes = mixing.text_sizes(read_table(spark, base_dir, "documents"))
    return mixing.words_taken(sizes.checkpoint())


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return neighbors.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def toxicity_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.Model:
    """A model of the labels of ``docs``, a fifth of which are held out."""
    labels = read_table(spark, base_dir, "labels").where(~F.expr(HELD_OUT)).select("doc_id", "toxic")
    return toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = documents(spark, base_dir)
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, docs, base_dir))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to files and list what the files hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(documents(spark, base_dir), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_documents(spark, path)


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sequence and place of every piece of every document."""
    checkpoint_root(spark)
    pieces = packing.token_pieces(documents(spark, base_dir), tokenizer_path("byte_bpe_50k.json"), 0, 2048)
    return packing.pack(pieces.drop("row", "ids").checkpoint(), 2048)


def sharding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents from the files they lie in to 40 shards of equal size, and list
    what the shards hold."""
    docs, shards, path = read_table(spark, base_dir, "documents"), 40, scratch_path(spark, "shards")
    sharding.reshard(docs, sharding.file_number(F.input_file_name(), shards), shards, path)
    return spark.read.parquet(path).select(
        "row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
