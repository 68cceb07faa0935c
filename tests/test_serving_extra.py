import pytest
from pyspark.sql import functions as F

from reviewlens.plans import serving as SV
from reviewlens.sources import files as SF
from reviewlens.sources.tables import read_table


def test_bundle_probabilities(spark, sf001):
    valid = SV.validate_score_requests(spark, sf001).where("status = 200").count()
    assert SV.linear_model_scores(spark, sf001).count() == 2 * valid
    for r in SV.blend_scores(spark, sf001).collect()[:400]:
        assert r["p"] == pytest.approx(r["alpha"] * r["p_text"] + (1 - r["alpha"]) * r["p_meta"], abs=1e-12)


def test_display_fields(spark):
    long_text = "x" * 81
    df = spark.createDataFrame([(1, 1, long_text, "fake", 100.4), (1, 2, "short", "genuine", 12.5)],
                               "upload_id long, line_no long, text string, label string, fake_percent double")
    got = {r["line_no"]: r for r in SV.display_fields(df).collect()}
    assert got[1]["preview"] == "x" * 80 + "…" and got[1]["verdict"] == "FAKE" and got[1]["percent"] == 100
    assert got[2]["preview"] == "short" and got[2]["verdict"] == "GENUINE" and got[2]["percent"] == 13


def test_feature_skew_only_in_punctuation(spark, sf001):
    got = {r["feature"]: r["mean_abs_diff"] for r in SV.feature_skew_report(spark, sf001).collect()}
    assert set(got) >= {"punctuation_ratio", "char_count"}
    assert all(v == 0.0 for k, v in got.items() if k != "punctuation_ratio")
    assert got["punctuation_ratio"] >= 0.0


def test_summary_and_queue(spark, sf001):
    summary = SV.upload_summary(spark, sf001).collect()
    assert all(r["total_reviews"] == r["fake_count"] + r["genuine_count"] for r in summary)
    queue = SV.review_queue(spark, sf001).collect()
    assert all(r["disagreement"] for r in queue)


def test_file_readers(spark, tmp_path):
    # Made-up files: a review export with a quoted multi-line cell, an upload, request lines.
    reviews = tmp_path / "reviews.csv"
    reviews.write_text('text,label,rating\n"line one\nline two",fake,5\n"say ""hi""",0,n/a\n')
    rows = SF.read_reviews_csv(spark, str(reviews)).orderBy("row_id").collect()
    assert [r["text"] for r in rows] == ["line one\nline two", 'say "hi"'] and rows[1]["rating"] == "n/a"
    up = tmp_path / "up.csv"
    up.write_text("text,rating\nok,4\n")
    got = SF.read_upload_csv(spark, str(up)).collect()[0]
    assert got["verified_purchase"] is None and got["line_no"] == 1
    bad = tmp_path / "bad.csv"
    bad.write_text("Text\nx\n")
    with pytest.raises(ValueError, match="text column"):
        SF.read_upload_csv(spark, str(bad))
    req = tmp_path / "req.jsonl"
    req.write_text('{"text": "a"}\n{"text": ""}\n')
    statuses = sorted(r["status"] for r in SV.validated_requests(SF.read_requests(spark, str(req))).collect())
    assert statuses == [200, 400]
