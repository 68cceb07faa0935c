"""Scoring requests as a Structured Streaming job.

Plan: file stream of request rows -> ``dropDuplicates(request_id)`` (state kept in the
checkpoint, so a request delivered twice, in any two micro-batches, is scored once; no
watermark, late rows included) -> per micro-batch: validate, quarantine invalid rows,
score valid ones with the routed bundle(s).

Restart safety: the stream's offsets and dedupe state live in the checkpoint; each
micro-batch writes its rows into folders named by the batch id with ``overwrite``, so a
batch replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.requests import validate_requests
from reviewlens.plans.serving import score_valid_requests
from reviewlens.session import job_dir
from reviewlens.sources.tables import read_table, read_table_stream

SCORED_COLUMNS = ["request_id", "bundle", "endpoint", "label", "fake_probability", "threshold_percent",
                  "model_version"]


def request_batch_writer(weights: DataFrame, settings: DataFrame, out_dir: str):
    """The foreachBatch function: validate, quarantine, score, write idempotently per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch).persist()
        try:
            (checked.where(F.col("status") != 200)
             .select("request_id", "received_at", "endpoint", "status", "error", "body")
             .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
            scored = score_valid_requests(checked.where(F.col("status") == 200), weights, settings)
            scored.select(*SCORED_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/scored/batch_id={batch_id}")
        finally:
            checked.unpersist()

    return write_batch


def start_request_stream(spark: SparkSession, requests: DataFrame, weights: DataFrame, settings: DataFrame,
                         out_dir: str, checkpoint_dir: str, available_now: bool = True,
                         processing_time: str | None = None):
    """Start the streaming query over a streaming DataFrame of request rows."""
    deduped = requests.dropDuplicates(["request_id"])
    writer = (deduped.writeStream.foreachBatch(request_batch_writer(weights, settings, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """The scored-request output table (all micro-batches)."""
    return spark.read.parquet(f"{out_dir}/scored").select(*SCORED_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id")


def score_request_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the request stream over ``score_requests`` until caught up; return the scored table.

    ``out_dir`` (default: a new folder under the shared checkpoint folder) holds the
    output tables and the checkpoint; calling again with the same folder resumes.
    """
    out_dir = out_dir or job_dir(spark, "score_request_stream")
    source = read_table_stream(spark, base_dir, "score_requests", max_files_per_trigger)
    weights = read_table(spark, base_dir, "model_weights")
    settings = read_table(spark, base_dir, "model_settings")
    query = start_request_stream(spark, source, weights, settings, out_dir, f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return read_scored(spark, out_dir)
