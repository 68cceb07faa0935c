"""Scoring uploaded files as they arrive, with uploads and their lines as two streams.

Plan:
  * query 1 (checks): uploads stream -> file checks -> per micro-batch, write every
    upload's verdict (rejected ones with their error) into ``checks/batch_id=N``;
  * query 2 (scores): uploads stream (accepted only, with their bundle) joined with
    the upload_rows stream (repeated deliveries of a line dropped) on upload_id. The
    stream-stream inner join keeps both sides in state, so lines and their upload may
    arrive in any order; each matched line is scored in its micro-batch and written to
    ``scored/batch_id=N``.

Restart safety: offsets, join and dedupe state are in the checkpoints; each micro-batch
overwrites only its own folder, so a replayed batch does not repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import scoring as S
from reviewlens.operators.uploads import check_uploads, line_inputs
from reviewlens.plans.serving import format_results
from reviewlens.session import job_dir
from reviewlens.sources.tables import read_table, read_table_stream

RESULT_COLUMNS = ["upload_id", "line_no", "text", "label", "fake_probability", "fake_percent", "threshold",
                  "model_version"]


def _writer(out_dir: str, folder: str, transform):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{out_dir}/{folder}/batch_id={batch_id}")
    return write_batch


def start_upload_streams(uploads: DataFrame, upload_rows: DataFrame, weights: DataFrame, settings: DataFrame,
                         out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the checks query and the scoring query; returns both."""
    checks = check_uploads(uploads)

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")

    q_checks = trig(checks.writeStream.foreachBatch(
        _writer(out_dir, "checks", lambda b: b.select("upload_id", "file_name", "accepted", "error", "bundle")))
        .option("checkpointLocation", f"{checkpoint_dir}/checks")).start()

    accepted = checks.where("accepted").select("upload_id", "bundle")
    lines = upload_rows.dropDuplicates(["upload_id", "line_no"])
    joined = lines.join(accepted, "upload_id")

    def score_batch(batch: DataFrame) -> DataFrame:
        docs = line_inputs(batch).join(batch.select("upload_id", "line_no", "bundle"), ["upload_id", "line_no"])
        return format_results(S.score(docs, ["upload_id", "line_no"], weights, settings),
                              ["upload_id", "line_no"]).select(*RESULT_COLUMNS)

    q_scores = trig(joined.writeStream.foreachBatch(_writer(out_dir, "scored", score_batch))
                    .option("checkpointLocation", f"{checkpoint_dir}/scores")).start()
    return q_checks, q_scores


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/scored").select(*RESULT_COLUMNS)


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/checks").where(~F.col("accepted")).drop("batch_id")


def score_upload_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both upload streams until caught up; return the scored lines table."""
    out_dir = out_dir or job_dir(spark, "score_upload_stream")
    uploads = read_table_stream(spark, base_dir, "uploads", max_files_per_trigger)
    rows = read_table_stream(spark, base_dir, "upload_rows", max_files_per_trigger)
    weights = read_table(spark, base_dir, "model_weights")
    settings = read_table(spark, base_dir, "model_settings")
    for q in start_upload_streams(uploads, rows, weights, settings, out_dir, f"{out_dir}/_checkpoint"):
        q.awaitTermination()
    return read_scored(spark, out_dir)
