"""Saving and loading a model bundle as a folder of tables.

A bundle folder holds four parts, each written by Spark:
  ``vocabulary/``  (component, term, idf, coef)          parquet
  ``scaling/``     (component, feature, coef, mean, std) parquet
  ``intercepts/``  (component, intercept)                parquet
  ``metadata/``    one JSON record: version, name, threshold, blend weights, flags
Loading checks that every part is present and raises ``FileNotFoundError`` naming the
missing part otherwise, then rebuilds the weight and settings rows the scorer reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.scoring import clean_weights

PARTS = ("vocabulary", "scaling", "intercepts", "metadata")


def save_bundle(weights: DataFrame, settings: DataFrame, bundle: str, path: str) -> str:
    """Write bundle ``bundle`` from the weight and settings tables under ``path``."""
    w = clean_weights(weights).where(F.col("bundle") == bundle)
    w.where(F.col("kind") == "term").select(
        "component", F.col("feature").alias("term"), "idf", F.col("weight").alias("coef")
    ).write.mode("errorifexists").parquet(f"{path}/vocabulary")
    w.where(F.col("kind") == "numeric").select(
        "component", "feature", F.col("weight").alias("coef"), "mean", "std"
    ).write.mode("errorifexists").parquet(f"{path}/scaling")
    w.where(F.col("kind") == "intercept").select(
        "component", F.col("weight").alias("intercept")
    ).write.mode("errorifexists").parquet(f"{path}/intercepts")
    meta = settings.where(F.col("bundle") == bundle)
    if meta.limit(1).count() == 0:
        raise ValueError(f"no settings row for bundle {bundle!r}")
    meta.coalesce(1).write.mode("errorifexists").json(f"{path}/metadata")
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def load_bundle(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(weights rows, settings row) of the bundle saved under ``path``."""
    missing = [p for p in PARTS if not _exists(spark, f"{path}/{p}")]
    if missing:
        raise FileNotFoundError(f"model bundle at {path} is missing: {', '.join(missing)}")
    meta = spark.read.schema(
        "bundle STRING, model_version STRING, model_name STRING, threshold DOUBLE, blend_weight_text DOUBLE, "
        "blend_weight_metadata DOUBLE, include_behavioral STRING, random_seed INT").json(f"{path}/metadata")
    bundle = F.lit(meta.select("bundle").first()["bundle"])
    vocab = spark.read.parquet(f"{path}/vocabulary").select(
        bundle.alias("bundle"), "component", F.lit("term").alias("kind"), F.col("term").alias("feature"),
        F.col("coef").alias("weight"), "idf", F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("std"))
    scaling = spark.read.parquet(f"{path}/scaling").select(
        bundle.alias("bundle"), "component", F.lit("numeric").alias("kind"), "feature",
        F.col("coef").alias("weight"), F.lit(None).cast("double").alias("idf"), "mean", "std")
    inter = spark.read.parquet(f"{path}/intercepts").select(
        bundle.alias("bundle"), "component", F.lit("intercept").alias("kind"),
        F.lit(None).cast("string").alias("feature"), F.col("intercept").alias("weight"),
        F.lit(None).cast("double").alias("idf"), F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("std"))
    return vocab.unionByName(scaling).unionByName(inter), meta
