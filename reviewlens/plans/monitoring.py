"""How the saved bundles do on data they weren't trained on: outside datasets and incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as TX
from reviewlens.functions.values import decimal_or_zero
from reviewlens.operators import metrics as M
from reviewlens.operators import scoring as S
from reviewlens.plans.corpus import cg_or_reviews
from reviewlens.plans.serving import BUNDLES, validated_requests
from reviewlens.session import job_dir
from reviewlens.sources.corpus import parse_corpus
from reviewlens.sources.tables import read_table


def bundle_metrics(reviews: DataFrame, weights: DataFrame, settings: DataFrame, group: str = "dataset") -> DataFrame:
    """Metrics of every bundle on each group of labelled ``reviews`` (group, text, label and inputs).

    Rows without a 0/1 label and null or blank texts are left out; repeated rows count each time. A text is
    fake when its probability reaches the bundle's own threshold.
    """
    spark = reviews.sparkSession
    usable = reviews.where(F.col("label").isin(0, 1) & ~F.col("text").rlike(rf"(?U)^[{TX.WS_CLASS}]*$"))
    # Rows have no key of their own; they get one in a written table, so that every later step sees the same.
    out_dir = job_dir(spark, "bundle-metrics")
    usable.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{out_dir}/reviews")
    keyed = spark.read.parquet(f"{out_dir}/reviews").withColumn("bundles", F.array(*(F.lit(b) for b in BUNDLES)))
    scored = S.score(keyed.withColumnRenamed("label", "truth"), ["row"], weights, settings)
    scored.select(group, "bundle", F.col("truth").alias("label"), "p", "threshold").write.parquet(f"{out_dir}/scores")
    long, by = spark.read.parquet(f"{out_dir}/scores"), [group, "bundle"]
    counts = M.with_classification_metrics(M.confusion_counts(long, by, F.col("threshold")))
    rows = (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("rows")
    return counts.join(M.roc_auc_exact(long, by), by).join(M.brier_score(long, by), by).join(M.expected_calibration_error(long, by), by) \
        .select(*by, rows, "tn", "fp", "fn", "tp", "precision", "recall", "f1", "accuracy", "roc_auc", "brier", "ece_10")


def external_dataset_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the saved bundles on the two outside datasets: CG / OR reviews and the hotel corpus."""
    nothing = {"helpful_vote": F.lit(0.0), "verified_purchase": F.lit(0)}
    cg_or = cg_or_reviews(spark, base_dir).select(F.lit("cg_or").alias("dataset"), "text", "label", decimal_or_zero("rating").alias("rating"))
    hotel = parse_corpus(read_table(spark, base_dir, "corpus_files")).select(F.lit("hotel").alias("dataset"), "text", "label", F.lit(0.0).alias("rating"))
    return bundle_metrics(cg_or.union(hotel).withColumns(nothing), read_table(spark, base_dir, "model_weights"), read_table(spark, base_dir, "model_settings"))


def feature_drift(valid: DataFrame, weights: DataFrame) -> DataFrame:
    """Means per UTC month of the inputs and style features of ``valid`` requests against the training statistics.

    ``drift`` is the distance to the training mean in training standard deviations (a deviation of 0 counts as
    1). A feature without training statistics has a null drift.
    """
    feats = valid.withColumns(TX.style_feature_columns(F.col("text"), "serving"))
    month = F.trunc(F.to_utc_timestamp("received_at", F.current_timezone()), "month").alias("month")
    means = feats.groupBy(month).agg(F.count("*").alias("requests"), *(F.avg(F.col(f).cast("double")).alias(f) for f in TX.NUMERIC_FEATURES))
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean")) for f in TX.NUMERIC_FEATURES))).alias("pair")
    trained = S.clean_weights(weights).where("bundle = 'v1' and component = 'text' and kind = 'numeric'") \
        .select("feature", F.col("mean").alias("training_mean"), F.col("std").alias("training_std"))
    spread = F.when(F.col("training_std") == 0, F.lit(1.0)).otherwise(F.col("training_std"))
    return means.select("month", "requests", pairs).select("month", "pair.feature", "requests", "pair.mean").join(trained, "feature", "left") \
        .select("month", "feature", "requests", "mean", "training_mean", "training_std", ((F.col("mean") - F.col("training_mean")) / spread).alias("drift"))


def request_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each month's scoring requests have moved from the data that the v1 bundle was trained on."""
    valid = validated_requests(read_table(spark, base_dir, "score_requests")).where(F.col("status") == 200)
    return feature_drift(valid, read_table(spark, base_dir, "model_weights"))
