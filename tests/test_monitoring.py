"""Bundles on outside datasets, and drift of incoming requests."""

from datetime import date, datetime, timezone

import pytest

from reviewlens.plans import monitoring, serving
from reviewlens.sources.tables import SCHEMAS


def test_outside_datasets(spark, sf0001):
    got = monitoring.external_dataset_metrics(spark, sf0001).collect()
    assert {(r["dataset"], r["bundle"]) for r in got} == {(d, b) for d in ("cg_or", "hotel") for b in serving.BUNDLES}
    for dataset in ("cg_or", "hotel"):
        assert len({(r["rows"], r["tp"] + r["fn"]) for r in got if r["dataset"] == dataset}) == 1


def test_drift(spark):
    at = lambda *day: datetime(*day, 12, tzinfo=timezone.utc)
    valid = spark.createDataFrame([(at(2024, 1, 5), "Good!", 5.0, 0.0, 1), (at(2024, 1, 31), "no", 3.0, 0.0, 0), (at(2024, 3, 1), "", 1.0, 0.0, 0)],
                                  "received_at timestamp, text string, rating double, helpful_vote double, verified_purchase long")
    weights = spark.createDataFrame([("v1", "text", "numeric", "rating", 1.0, None, 3.0, 2.0), ("v1", "text", "numeric", "char_count", 1.0, None, 0.5, 0.0)],
                                    SCHEMAS["model_weights"])
    got = {(r["month"], r["feature"]): r for r in monitoring.feature_drift(valid, weights).collect()}
    assert len(got) == 20 and {k[0] for k in got} == {date(2024, 1, 1), date(2024, 3, 1)}
    january = lambda feature: tuple(got[date(2024, 1, 1), feature])[2:]
    assert january("rating") == (2, 4.0, 3.0, 2.0, 0.5) and january("char_count") == (2, 3.5, 0.5, 0.0, 3.0)
    assert january("exclamation_count") == (2, 0.5, None, None, None)
    assert january("avg_word_len")[1] == pytest.approx(3.5)
