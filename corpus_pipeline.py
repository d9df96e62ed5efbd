"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of the
table ``documents`` and holds what the stage before has kept.  All stages but the
last return the same columns, with ``n_chars`` following the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import jobs, mixing, packing, secret_scan, simhash, toxicity
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", n_chars)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labels doesn't find toxic."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies.

    Documents without an id belong to no group and stay."""
    groups = simhash.near_duplicates(docs.where("doc_id is not null"))
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return _counted(secret_scan.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and as much of each, as the weights of the sources say."""
    return _counted(mixing.mixed_texts(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 2048 token ids, with the documents they are made of."""
    pieces = packing.token_pieces(docs, jobs.tokenizer_path("byte_bpe_50k.json"), 0, 2048, shrink=True)
    path = scratch_path(spark, "pieces")
    pieces.drop("ids_crc32").write.parquet(path)
    return packing.sequences(packing.pack(spark.read.parquet(path), 2048, ("row", "piece")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.  What a stage returns is
    written to the shared checkpoint folder and read again by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
