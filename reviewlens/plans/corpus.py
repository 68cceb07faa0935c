"""Jobs turning other review sources into the labelled review layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import job_dir
from reviewlens.sources.corpus import corpus_report, parse_corpus
from reviewlens.sources.tables import read_table

# Generated-review dataset labels: CG (computer-generated) = fake, OR (original) = genuine.
CG_OR_LABELS = {"cg": 1, "or": 0}


def ingest_path_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled review rows of the hotel corpus, with class, polarity, fold, hotel and counter.

    Skipped files and files whose name contradicts their folder are listed in a new job folder.
    """
    files = read_table(spark, base_dir, "corpus_files")
    corpus_report(files).write.json(job_dir(spark, "corpus-report") + "/files")
    return parse_corpus(files)


def cg_or_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CG/OR dataset in the review layout: text, label (1 fake, 0 genuine, null unknown), rating, category."""
    rows = read_table(spark, base_dir, "cg_or_rows")
    key = F.lower(F.trim(F.col("label")))
    label = F.when(key == "cg", F.lit(1)).when(key == "or", F.lit(0))
    return rows.select(F.col("text_").alias("text"), label.alias("label"), F.col("label").alias("raw_label"),
                       F.col("rating").try_cast("double").alias("rating"), "category")
