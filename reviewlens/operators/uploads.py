"""Checks on uploaded CSV files before batch scoring, and the per-line inputs of accepted ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import values as V
from reviewlens.functions.text import WS_CLASS
from reviewlens.operators.requests import ERR_VERSION, VALID_VERSIONS

ERR_NO_FILE = "Please choose a CSV file"
ERR_NOT_CSV = "Only CSV files are supported"
ERR_NO_TEXT = "CSV must contain a text column"


def form_version(model_version: Column) -> Column:
    """Canonical bundle of the batch form's model_version (absent / blank = v3), null if invalid."""
    v = F.lower(F.regexp_replace(F.coalesce(model_version, F.lit("v3")), rf"(?U)^[{WS_CLASS}]+|[{WS_CLASS}]+$", ""))
    v = F.when(v == "", F.lit("v3")).otherwise(v)
    return F.when(v.isin(VALID_VERSIONS), F.regexp_replace(v, "^phase1-", ""))


def check_uploads(uploads: DataFrame) -> DataFrame:
    """accepted, error and bundle per upload; first failing check wins."""
    name = F.col("file_name")
    bundle = form_version(F.col("model_version"))
    error = (F.when(name.isNull() | (name == ""), F.lit(ERR_NO_FILE))
             .when(~F.lower(name).endswith(".csv"), F.lit(ERR_NOT_CSV))
             .when(~F.coalesce(F.array_contains(F.col("header"), "text"), F.lit(False)), F.lit(ERR_NO_TEXT))
             .when(bundle.isNull(), F.lit(ERR_VERSION)))
    return uploads.select(
        "upload_id", "file_name", "model_version", "uploaded_at",
        error.isNull().alias("accepted"), error.alias("error"),
        F.when(error.isNull(), bundle).alias("bundle"))


def distinct_lines(upload_rows: DataFrame) -> DataFrame:
    """Upload lines with repeated deliveries of the same (upload_id, line_no) removed.

    Repeated lines are identical copies, so a hash-based ``distinct`` suffices.
    """
    return upload_rows.distinct()


def line_inputs(lines: DataFrame) -> DataFrame:
    """Serving-profile inputs of each line: text null -> '', numbers unparseable/absent -> 0."""
    return lines.select(
        "upload_id", "line_no",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        V.decimal_or_zero("rating").alias("rating"),
        V.decimal_or_zero("helpful_vote").alias("helpful_vote"),
        V.truncated_int_or_zero("verified_purchase").alias("verified_purchase"),
    )
