"""Prepare a corpus for training: drop toxic texts, repeated lines and near copies, mix sources, encode.

Every stage takes (spark, docs, tables_dir) and returns a table that is written and read again as the
next stage's documents. Run it with ``run(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import line_duplicates, mixture, near_duplicates, sentencepiece_codec, toxicity
from reviewlens.llm.tables import free_name, read_documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.3, by a model trained on the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    score = free_name(docs, "toxicity")
    return toxicity.scored(docs, toxicity.trained_model(docs, labels), score).where(F.col(score) < 0.3).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document or line already has; n_chars follows."""
    left = line_duplicates.without_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group that shares at least 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixture.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the ids of their SentencePiece tokens in place of the text."""
    ids = free_name(docs, "ids")
    vocabulary = sentencepiece_codec.load_vocabulary(sentencepiece_codec.vocabulary_path())
    return sentencepiece_codec.encoded(docs, vocabulary, ids).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
