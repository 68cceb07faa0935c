"""The folder corpus of hotel reviews: labels and metadata taken from each file's path.

Layout: ``.../<positive|negative>_polarity/<deceptive|truthful>_from_<source>/fold<k>/
<d|t>_<hotel>_<n>.txt``. The folder decides the label (deceptive = 1 = fake); the file
name prefix is only checked against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.files import read_whole_files

REVIEW_PATH = (r"(positive|negative)_polarity/(deceptive|truthful)_from_[^/]+/fold([0-9]+)/"
               r"([dt])_([a-z]+)_([0-9]+)\.(?i:txt)$")


def read_corpus_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` read whole, with its path: (path, content)."""
    return read_whole_files(spark, root).select("path", F.decode(F.col("content"), "UTF-8").alias("content"))


def parse_corpus(files: DataFrame) -> DataFrame:
    """Rows of (path, content) -> labelled review rows; files off the layout are dropped."""
    p = F.col("path")

    def part(i):
        return F.regexp_extract(p, REVIEW_PATH, i)

    matched = files.where(p.rlike(REVIEW_PATH))
    return matched.select(
        "path",
        F.when(part(2) == "deceptive", F.lit(1)).otherwise(F.lit(0)).alias("label"),
        part(1).alias("polarity"),
        part(3).cast("int").alias("fold"),
        part(5).alias("hotel"),
        part(6).cast("bigint").alias("file_no"),
        ((part(4) == "d") == (part(2) == "deceptive")).alias("prefix_agrees"),
        F.col("content").alias("text"),
    )


def corpus_report(files: DataFrame) -> DataFrame:
    """Files needing attention: ``skipped`` (not a review file) or ``prefix_contradicts_folder``."""
    p = F.col("path")
    reviews = parse_corpus(files)
    skipped = files.where(~p.rlike(REVIEW_PATH)).select("path", F.lit("skipped").alias("issue"))
    contradict = reviews.where(~F.col("prefix_agrees")).select("path", F.lit("prefix_contradicts_folder").alias("issue"))
    return skipped.unionByName(contradict)
