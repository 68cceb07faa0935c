"""Readers for the review tables stored as parquet (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column layout of each input table the jobs read. Reading with a fixed schema keeps
# the jobs independent of schema inference and lets parquet prune unused columns.
SCHEMAS: dict[str, str] = {
    "review_rows": "row_id BIGINT, text STRING, label STRING, rating STRING, helpful_vote STRING, "
                   "verified_purchase STRING, asin STRING, user_id STRING, review_ts TIMESTAMP",
    "score_requests": "request_id BIGINT, received_at TIMESTAMP, endpoint STRING, body STRING",
    "uploads": "upload_id BIGINT, file_name STRING, header ARRAY<STRING>, model_version STRING, "
               "uploaded_at TIMESTAMP",
    "upload_rows": "upload_id BIGINT, line_no BIGINT, text STRING, rating STRING, helpful_vote STRING, "
                   "verified_purchase STRING",
    "corpus_files": "path STRING, content STRING",
    "cg_or_rows": "category STRING, rating STRING, label STRING, text_ STRING",
    "holdout_scores": "score_row_id BIGINT, split STRING, label INT, p_logistic DOUBLE, p_sgd_log DOUBLE, "
                      "p_linear_svc DOUBLE, p_text DOUBLE, p_meta DOUBLE",
    "model_weights": "bundle STRING, component STRING, kind STRING, feature STRING, weight DOUBLE, "
                     "idf DOUBLE, mean DOUBLE, std DOUBLE",
    "model_settings": "bundle STRING, model_version STRING, model_name STRING, threshold DOUBLE, "
                      "blend_weight_text DOUBLE, blend_weight_metadata DOUBLE, include_behavioral STRING, "
                      "random_seed INT",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: new parquet files in its folder become new rows.

    A table stored as a single file is streamed through a one-file pattern over its folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if _is_file(spark, path):
        reader = reader.option("basePath", base_dir.rstrip("/"))
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)
