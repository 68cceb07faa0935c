import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import metrics as M
from tests.helpers import  rows_of


def test_roc_auc_approx_falls_back_to_exact_when_bins_are_coarse(spark):
    # Made-up scores: two bins only, so the histogram bound is loose and the exact path runs.
    rows = [("s", "m", i % 2, (i % 97) / 97.0) for i in range(400)]
    df = spark.createDataFrame(rows, "split string, model string, label int, p double")
    exact = rows_of(M.roc_auc_exact(df, ["split", "model"]))[0][2]
    approx = rows_of(M.roc_auc_approx(df, ["split", "model"], tolerance=0.0001, bins=2))[0][2]
    assert approx == pytest.approx(exact, abs=1e-12)


def test_roc_auc_swap_law_and_single_class(spark):
    rows = [("a", "m", 1, 0.9), ("a", "m", 0, 0.1), ("a", "m", 1, 0.4), ("a", "m", 0, 0.4),
            ("b", "m", 1, 0.3), ("b", "m", 1, 0.7)]
    df = spark.createDataFrame(rows, "split string, model string, label int, p double")
    got = {r[0]: r[2] for r in rows_of(M.roc_auc_exact(df, ["split", "model"]))}
    # pairs: (0.9>0.1) (0.9>0.4) (0.4>0.1) (0.4=0.4 -> 1/2) => 3.5/4
    assert got["a"] == pytest.approx(0.875)
    assert got["b"] is None
    swapped = df.withColumn("label", 1 - F.col("label"))
    got2 = {r[0]: r[2] for r in rows_of(M.roc_auc_exact(swapped, ["split", "model"]))}
    assert got2["a"] == pytest.approx(1 - 0.875)


def test_reliability_edges(spark):
    rows = [("s", "m", 1, 0.3), ("s", "m", 0, 1.0), ("s", "m", 0, 0.0), ("s", "m", 1, 0.30000000000000004)]
    df = spark.createDataFrame(rows, "split string, model string, label int, p double")
    bins = {r[2]: r[3] for r in rows_of(M.reliability_table(df, ["split", "model"]))}
    assert bins == {2: 1, 3: 1, 9: 1, 0: 1}


def test_ece_known_values(spark):
    # A perfectly calibrated set of rows gives 0; a fully wrong one gives 1.
    good = [("s", "m", 1, 1.0), ("s", "m", 0, 0.0)]
    bad = [("t", "m", 0, 1.0), ("t", "m", 1, 0.0)]
    df = spark.createDataFrame(good + bad, "split string, model string, label int, p double")
    got = {r[0]: (r[2], r[4]) for r in rows_of(M.expected_calibration_error(df, ["split", "model"]))}
    assert got["s"] == (0.0, 0.0)
    assert got["t"] == (1.0, 1.0)
