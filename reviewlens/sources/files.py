"""Readers for review exports and scoring inputs stored as CSV or JSON-lines text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its bytes: (path, content).

    File scans skip zero-length files but list them, so those listed and not read are added back with empty
    content. Spark lists the folders in parallel; only paths pass the driver.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    listed = spark.createDataFrame([(file,) for file in files.inputFiles()], "file STRING")
    empty = listed.join(files.select(F.input_file_name().alias("file")), "file", "left_anti")
    # Listed names are encoded as in a URL, and may have an empty host; the column ``path`` has neither.
    path = F.regexp_replace(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), "^([^:/]+):///", "$1:/")
    return files.select("path", "content").union(empty.select(path, F.lit(b"")))


REVIEW_CSV_COLUMNS = ["text", "label", "rating", "helpful_vote", "verified_purchase"]


def read_reviews_csv(spark: SparkSession, path: str, id_column: str | None = None) -> DataFrame:
    """A labelled review CSV with every cell kept as a string (quoted multi-line cells allowed).

    ``row_id`` is the ``id_column`` when given; otherwise a monotonically increasing id,
    which follows file order only for a single file, so pass an id column for folders.
    """
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))
    row_id = F.col(id_column).cast("bigint") if id_column else F.monotonically_increasing_id()
    return df.withColumn("row_id", row_id)


def read_upload_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file uploaded for scoring: all cells as strings plus a 1-based ``line_no``.

    Raises ValueError when the file has no ``text`` column (letter case matters)."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("inferSchema", False).csv(path))
    if "text" not in df.columns:
        raise ValueError("CSV must contain a text column")
    for c in ("rating", "helpful_vote", "verified_purchase"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.withColumn("line_no", F.monotonically_increasing_id() + 1)


def read_requests(spark: SparkSession, path: str, endpoint: str = "predict") -> DataFrame:
    """JSON scoring requests stored one body per line: (request_id, endpoint, body)."""
    lines = spark.read.text(path)
    return lines.select(F.monotonically_increasing_id().alias("request_id"), F.lit(endpoint).alias("endpoint"),
                        F.col("value").alias("body"))


def read_requests_stream(spark: SparkSession, folder: str, endpoint: str = "predict") -> DataFrame:
    """New JSON-lines files in ``folder`` as a stream of request bodies; blank lines are skipped.

    A request's id comes from its file and line, so equal bodies stay separate requests and a replayed
    file gives the same ids. One task reads a whole file.
    """
    files = spark.readStream.text(folder, wholetext=True)
    lines = files.select(F.col("_metadata.file_path").alias("file"), F.posexplode(F.split("value", "\r?\n")).alias("line", "body"))
    return lines.where(F.trim("body") != "").select(
        F.xxhash64("file", "line").alias("request_id"), F.lit(endpoint).alias("endpoint"), "body",
        F.current_timestamp().alias("received_at"))
