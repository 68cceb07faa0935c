"""Scoring jobs: uploaded CSV files, JSON scoring requests, multi-model votes.

These are the batch forms of the scoring service: every uploaded file line or request
row is scored by the routed model bundle from ``model_weights`` / ``model_settings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.json_text import json_number, json_string
from reviewlens.operators import scoring as S
from reviewlens.operators.requests import validate_requests
from reviewlens.operators.uploads import check_uploads, distinct_lines, line_inputs
from reviewlens.session import job_dir
from reviewlens.sources.tables import read_table
from reviewlens.sources.upload_files import PARSED, parse_upload_files

BUNDLES = ["v1", "v2", "v3"]


def _model(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "model_weights"), read_table(spark, base_dir, "model_settings")


# ---------------------------------------------------------------- uploads

def upload_checks(uploads: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """check_uploads plus the number of distinct lines of each upload."""
    lines = (distinct_lines(upload_rows.select("upload_id", "line_no"))
             .groupBy("upload_id").agg(F.count(F.lit(1)).alias("lines")))
    checks = check_uploads(uploads)
    return (checks.join(lines, "upload_id", "left")
            .withColumn("lines", F.coalesce(F.col("lines"), F.lit(0).cast("bigint"))))


def check_upload_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each uploaded file with the batch endpoint's error, route accepted ones."""
    checks = upload_checks(read_table(spark, base_dir, "uploads"), read_table(spark, base_dir, "upload_rows"))
    return checks.select("upload_id", "accepted", "error", "bundle", "lines")


def read_upload_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Read uploaded CSV files (upload_id, content) and tell which ones are readable.

    Writes ``lines/``, the data lines of readable files in the layout of ``upload_rows`` with all cells
    besides, and ``unreadable/``, the other files with their error (JSON lines). Returns upload_id, readable,
    lines and error of every file.
    """
    parse_upload_files(files).write.parquet(f"{out_dir}/parsed")
    parsed = files.sparkSession.read.schema(PARSED).parquet(f"{out_dir}/parsed")
    parsed.where("line_no > 0").drop("lines", "error").write.parquet(f"{out_dir}/lines")
    checked = parsed.where("line_no = 0").select("upload_id", F.col("error").isNull().alias("readable"), "lines", "error")
    checked.where("not readable").select("upload_id", "error").write.json(f"{out_dir}/unreadable")
    return checked


def format_results(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Batch endpoint result rows: percentages with two decimals and the lower-case verdict."""
    fp = S.percent(F.col("p"))
    return scored.select(*keys, "text", "label", fp.alias("fake_probability"), fp.alias("fake_percent"),
                         S.percent(F.col("threshold")).alias("threshold"), "model_version")


def score_uploads(uploads: DataFrame, upload_rows: DataFrame, weights: DataFrame, settings: DataFrame) -> DataFrame:
    """Score every line of every accepted upload with the upload's bundle."""
    accepted = check_uploads(uploads).where("accepted").select("upload_id", "bundle")
    lines = line_inputs(distinct_lines(upload_rows))
    docs = lines.join(accepted, "upload_id")
    scored = S.score(docs, ["upload_id", "line_no"], weights, settings)
    return format_results(scored, ["upload_id", "line_no"])


def _scored_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    weights, settings = _model(spark, base_dir)
    return score_uploads(read_table(spark, base_dir, "uploads"), read_table(spark, base_dir, "upload_rows"),
                         weights, settings)


def score_upload_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Formatted result rows of the batch endpoint for every line of every accepted upload.

    The rows, the rejected uploads, the CSV files and the summary are written to a new job folder.
    """
    out_dir = job_dir(spark, "upload-results")
    scored = _scored_uploads(spark, base_dir)
    scored.write.parquet(f"{out_dir}/rows")
    results = spark.read.schema(scored.schema).parquet(f"{out_dir}/rows")
    write_upload_results(results, check_uploads(read_table(spark, base_dir, "uploads")), out_dir)
    return results


def write_upload_results(results: DataFrame, checks: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the batch outputs under ``out_dir``:

    * ``rejected/`` - uploads that failed a check, with their error (JSON lines);
    * ``results/upload_id=<id>/`` - one CSV per accepted upload with header
      text,label,fake_probability,fake_percent,threshold,model_version, lines in order;
    * ``upload_summary/`` - per upload: total, fake, genuine and manual-review counts.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("rejected", "results", "upload_summary")}
    checks.where(~F.col("accepted")).select("upload_id", "file_name", "error").write.mode("errorifexists").json(
        paths["rejected"])
    (results.repartition("upload_id").sortWithinPartitions("upload_id", "line_no")
     .select("upload_id", "text", "label", "fake_probability", "fake_percent", "threshold", "model_version")
     .write.mode("errorifexists").partitionBy("upload_id")
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(paths["results"]))
    summary = results.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("label") == "fake").alias("fake_count"),
        F.count_if(F.col("label") != "fake").alias("genuine_count"),
        F.lit(0).cast("bigint").alias("manual_review_count"),
    )
    summary.write.mode("errorifexists").json(paths["upload_summary"])
    return paths


DOWNLOAD_HEADER = "text,label,fake_probability"


def download_lines(results: DataFrame) -> DataFrame:
    """The browser download line of each result row: JSON-encoded text, label, probability."""
    line = F.concat_ws(",", json_string(F.col("text")), json_string(F.col("label")),
                       json_number(F.col("fake_probability")))
    return results.select("upload_id", "line_no", line.alias("csv_line"))


def download_results_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-column download lines (text, label, fake probability), JSON-encoded per value.

    One file per accepted upload is written to a new job folder.
    """
    out_dir = job_dir(spark, "downloads")
    download_lines(_scored_uploads(spark, base_dir)).write.parquet(f"{out_dir}/rows")
    lines = spark.read.parquet(f"{out_dir}/rows")
    write_download_files(lines, f"{out_dir}/files")
    return lines


def write_download_files(lines: DataFrame, out_dir: str) -> str:
    """One text file per upload (``upload_id=<id>/``): the header line, then the lines in order."""
    header = lines.select("upload_id").distinct().select(
        "upload_id", F.lit(0).cast("bigint").alias("line_no"), F.lit(DOWNLOAD_HEADER).alias("csv_line"))
    allrows = header.unionByName(lines)
    (allrows.repartition("upload_id").sortWithinPartitions("upload_id", "line_no")
     .select("upload_id", F.col("csv_line").alias("value"))
     .write.mode("errorifexists").partitionBy("upload_id").text(out_dir))
    return out_dir


# ---------------------------------------------------------------- requests

def validated_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id, validated.

    Repeated deliveries of a request are identical in every column, so a hash-based
    ``distinct`` (map-side combined) removes them.
    """
    distinct = requests.distinct()
    return validate_requests(distinct)


def validate_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, error, parsed inputs and routed bundle of every scoring request."""
    v = validated_requests(read_table(spark, base_dir, "score_requests"))
    return v.select("request_id", "endpoint", "status", "error", "text", "rating", "helpful_vote",
                    "verified_purchase", "bundle")


def score_valid_requests(valid: DataFrame, weights: DataFrame, settings: DataFrame) -> DataFrame:
    """Score valid requests: ``predict`` with its routed bundle, ``predict_all`` with all three."""
    bundles = F.when(F.col("endpoint") == "predict_all", F.array(*[F.lit(b) for b in BUNDLES])).otherwise(F.array("bundle"))
    docs = valid.select("request_id", "endpoint", bundles.alias("bundles"), "text", "rating", "helpful_vote", "verified_purchase")
    scored = S.score(docs, ["request_id"], weights, settings)
    return scored.select(
        "request_id", "bundle", "endpoint", "label",
        S.percent(F.col("p")).alias("fake_probability"),
        S.percent(F.col("threshold")).alias("threshold_percent"),
        "model_version")


def score_requests_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid request scored by its bundle(s): the batch twin of the request stream."""
    weights, settings = _model(spark, base_dir)
    valid = validated_requests(read_table(spark, base_dir, "score_requests")).where(F.col("status") == 200)
    return score_valid_requests(valid, weights, settings)


def vote(scores: DataFrame) -> DataFrame:
    """Per request: the three bundle verdicts, whether they disagree, the majority and the advice."""
    labels = scores.groupBy("request_id").agg(*[
        F.max(F.when(F.col("bundle") == b, F.col("label"))).alias(f"label_{b}") for b in BUNDLES])
    arr = F.array(*[F.col(f"label_{b}") for b in BUNDLES])
    n_fake = F.size(F.filter(arr, lambda x: x == "fake"))
    disagree = F.size(F.array_distinct(arr)) > 1
    majority = F.when(n_fake >= 2, F.lit("fake")).otherwise(F.lit("genuine"))
    return labels.select(
        "request_id", *[f"label_{b}" for b in BUNDLES],
        disagree.alias("disagreement"), majority.alias("majority_label"),
        F.when(disagree, F.lit("manual_review")).otherwise(majority).alias("recommendation"))


def predict_all_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts of the three bundles for each valid all-models request and the recommendation."""
    weights, settings = _model(spark, base_dir)
    valid = (validated_requests(read_table(spark, base_dir, "score_requests"))
             .where((F.col("status") == 200) & (F.col("endpoint") == "predict_all")))
    return vote(score_valid_requests(valid, weights, settings))


# ---------------------------------------------------------------- model bundles

def _multiset_diff(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """Per kind, how many distinct rows occur a different number of times in ``a`` and ``b``."""
    def counted(df, name):
        h = F.sha2(F.to_json(F.struct(*cols)), 256)
        return df.groupBy("kind", h.alias("h")).agg(F.count(F.lit(1)).alias(name))
    j = counted(a, "na").join(counted(b, "nb"), ["kind", "h"], "full")
    return (j.where(~F.coalesce(F.col("na"), F.lit(0)).eqNullSafe(F.coalesce(F.col("nb"), F.lit(0))))
            .groupBy("kind").agg(F.count(F.lit(1)).alias("diff")))


def model_artifact_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every bundle as a folder of tables, load it back and compare with the source rows.

    One row per bundle and weight kind: rows saved, rows loaded, and whether the loaded
    rows equal the source rows exactly.
    """
    from reviewlens.operators.artifacts import load_bundle, save_bundle
    from reviewlens.session import job_dir

    out_dir = out_dir or job_dir(spark, "model_bundles")
    weights, settings = _model(spark, base_dir)
    weights = S.clean_weights(weights)
    bundles = [r["bundle"] for r in settings.select("bundle").distinct().collect()]
    cols = ["bundle", "component", "kind", "feature", "weight", "idf", "mean", "std"]
    results = []
    for b in sorted(bundles):
        path = f"{out_dir}/{b}"
        save_bundle(weights, settings, b, path)
        loaded, _ = load_bundle(spark, path)
        src = weights.where(F.col("bundle") == b).select(*cols)
        dst = loaded.select(*cols)
        per_kind = (src.groupBy("kind").agg(F.count(F.lit(1)).alias("rows_saved"))
                    .join(dst.groupBy("kind").agg(F.count(F.lit(1)).alias("rows_loaded")), "kind", "full"))
        diff = _multiset_diff(src, dst, cols)
        results.append(per_kind.join(diff, "kind", "left").select(
            F.lit(b).alias("bundle"), "kind", "rows_saved", "rows_loaded",
            F.coalesce(F.col("diff"), F.lit(0)).eqNullSafe(0).alias("identical")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- probabilities and reports

def _all_bundle_docs(spark: SparkSession, base_dir: str, bundles: list[str]) -> DataFrame:
    valid = validated_requests(read_table(spark, base_dir, "score_requests")).where(F.col("status") == 200)
    return valid.select("request_id", F.array(*[F.lit(b) for b in bundles]).alias("bundles"),
                        "text", "rating", "helpful_vote", "verified_purchase")


def linear_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fake probability of every valid request's text and inputs under the v1 and v2 bundles."""
    weights, settings = _model(spark, base_dir)
    scored = S.score(_all_bundle_docs(spark, base_dir, ["v1", "v2"]), ["request_id"], weights, settings)
    return scored.select("request_id", "bundle", "p", "label", "threshold")


def blend_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """v3 probabilities of every valid request: text model, behaviour model, weight and blend."""
    weights, settings = _model(spark, base_dir)
    scored = S.score(_all_bundle_docs(spark, base_dir, ["v3"]), ["request_id"], weights, settings, with_parts=True)
    return scored.select("request_id", "p_text", "p_meta", "alpha", "p", "label", "threshold")


def upload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted upload: total reviews, fake, genuine and manual-review counts (the last always 0)."""
    results = _scored_uploads(spark, base_dir)
    return results.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("label") == "fake").alias("fake_count"),
        F.count_if(F.col("label") != "fake").alias("genuine_count"),
        F.lit(0).cast("bigint").alias("manual_review_count"))


def review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-models requests whose bundles disagree: the manual review queue."""
    return predict_all_vote(spark, base_dir).where(F.col("recommendation") == "manual_review")


def display_fields(results: DataFrame) -> DataFrame:
    """Result rows as a results table shows them: an 80-character preview (with an ellipsis
    when cut), the verdict in capitals and the percentage clamped to 0..100 as an integer."""
    text = F.coalesce(F.col("text"), F.lit(""))
    preview = F.concat(F.substring(text, 1, 80), F.when(F.length(text) > 80, F.lit("\u2026")).otherwise(F.lit("")))
    pct = F.greatest(F.lit(0), F.least(F.lit(100), F.round(F.col("fake_percent")).cast("int")))
    return results.select("upload_id", "line_no", preview.alias("preview"), F.upper("label").alias("verdict"),
                          pct.alias("percent"))


def feature_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per style feature, the mean absolute difference between the training and the serving
    feature definitions on the same uploaded lines (only the punctuation set differs)."""
    from reviewlens.functions import text as TX
    lines = distinct_lines(read_table(spark, base_dir, "upload_rows")).select(F.coalesce("text", F.lit("")).alias("text"))
    train = TX.style_feature_columns(F.col("text"), "training")
    serve = TX.style_feature_columns(F.col("text"), "serving")
    diffs = lines.select(*[F.abs(train[f] - serve[f]).alias(f) for f in TX.STYLE_FEATURES])
    row = diffs.agg(*[F.avg(f).alias(f) for f in TX.STYLE_FEATURES])
    pairs = ", ".join(f"'{f}', `{f}`" for f in TX.STYLE_FEATURES)
    return row.select(F.expr(f"stack({len(TX.STYLE_FEATURES)}, {pairs}) AS (feature, mean_abs_diff)"))
