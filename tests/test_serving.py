import csv
import glob
import json

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.json_text import json_number, json_string
from reviewlens.functions.text import term_counts
from reviewlens.operators import scoring as S
from reviewlens.plans import serving as SV
from reviewlens.sources.tables import SCHEMAS, read_table


BAD_NUMBER = "rating/helpful_vote/verified_purchase must be numeric"
BAD_VERSION = "model_version must be 'v1', 'v2', or 'v3'"

# Made-up request bodies covering each rule: endpoint, body, status, error, verified_purchase, bundle.
BODIES = [
    ("predict", '{"text": "ok", "rating": "2", "verified_purchase": 1.9}', 200, None, 1, "v3"),
    ("predict", '{"text": "ok", "verified_purchase": "1.5"}', 400, BAD_NUMBER, None, None),
    ("predict", '{"text": "ok", "verified_purchase": " 1 "}', 200, None, 1, "v3"),
    ("predict", '{"text": "ok", "rating": null}', 400, BAD_NUMBER, None, None),
    ("predict", '{"text": "ok", "rating": true, "helpful_vote": "1e2"}', 200, None, 0, "v3"),
    ("predict", '{"text": "ok", "helpful_vote": [1]}', 400, BAD_NUMBER, None, None),
    ("predict", '{"text": "\\u3000 \\t"}', 400, "Field text must be non-empty", None, None),
    ("predict", '{"text": 5}', 400, "Field text must be a string", None, None),
    ("predict", '{"text": null}', 400, "Field text must be a string", None, None),
    ("predict", "{}", 400, "Missing required field: text", None, None),
    ("predict", "[]", 400, "Invalid JSON body", None, None),
    ("predict", '"text"', 400, "Invalid JSON body", None, None),
    ("predict", '{"text": "ok"', 400, "Invalid JSON body", None, None),
    ("predict", "", 400, "Invalid JSON body", None, None),
    ("predict", '{"text": "ok", "model_version": " V2 "}', 200, None, 0, "v2"),
    ("predict", '{"text": "ok", "model_version": "PHASE1-V1"}', 200, None, 0, "v1"),
    ("predict_all", '{"text": "ok", "model_version": "v4"}', 200, None, 0, None),
    ("predict", '{"text": "ok", "model_version": "latest"}', 400, BAD_VERSION, None, None),
    ("predict", '{"text": "ok", "model_version": ""}', 200, None, 0, "v3"),
    ("predict", '{"text": "ok", "model_version": null}', 200, None, 0, "v3"),
    ("predict", '{"text": "' + "x" * 10001 + '"}', 413, "Field text exceeds max length 10000", None, None),
    ("predict", '{"text": "' + "x" * 10000 + '"}', 200, None, 0, "v3"),
]


def test_request_rules(spark):
    df = spark.createDataFrame([(i, *b[:2]) for i, b in enumerate(BODIES)], "request_id long, endpoint string, body string")
    for g in SV.validated_requests(df).collect():
        want = BODIES[g["request_id"]]
        assert (g["status"], g["error"], g["verified_purchase"], g["bundle"]) == want[2:], want[1][:60]


def small_model(spark):
    """Bundles with one term and one behaviour field, so that results can be worked out by hand."""
    weights = [(b, "text", k, f, w, i, m, s) for b in ("v1", "v2", "v3") for k, f, w, i, m, s in (
        ("intercept", None, 0.5, None, None, None), ("term", "good", 2.0, 3.0, None, None), ("term", "bad", -1.0, 3.0, None, None))]
    weights += [("v1", "text", "numeric", "rating", 1.0, None, 3.0, 2.0), ("v3", "behaviour", "intercept", None, 0.0, None, None, None),
                ("v3", "behaviour", "numeric", "rating", 1.0, None, 3.0, 2.0)]
    settings = [("v1", "m-v1", "small", 0.5, None, None, "yes", 1), ("v2", "m-v2", "small", 0.95, None, None, "no", 1),
                ("v3", "m-v3", "small", 0.5, 0.7, 0.3, "yes", 1)]
    return (spark.createDataFrame(weights, SCHEMAS["model_weights"]), spark.createDataFrame(settings, SCHEMAS["model_settings"]))


def test_scores_of_a_small_model(spark):
    # "Good good": one known term, so its unit vector gives the margin 0.5 + 2. A rating of 5 adds (5 - 3) / 2.
    # "good bad": two equal parts of 1 / sqrt(2), margin 0.5 + (2 - 1) / sqrt(2) = 1.20711.
    texts = [(1, "Good good", 5.0), (2, "good bad", 3.0), (3, "", 3.0), (4, "Good", float("inf"))]
    docs = spark.createDataFrame([(i, b, t, r, 0.0, 0) for i, t, r in texts for b in ("v1", "v2", "v3")],
                                 "k long, bundle string, text string, rating double, helpful_vote double, verified_purchase long")
    got = {(r["k"], r["bundle"]): (r["p"], r["label"]) for r in S.score(docs, ["k"], *small_model(spark)).collect()}
    want = {(1, "v1"): 0.970688, (1, "v2"): 0.924142, (1, "v3"): 0.7 * 0.924142 + 0.3 * 0.731059,
            (2, "v1"): 0.769787, (2, "v2"): 0.769787, (2, "v3"): 0.7 * 0.769787 + 0.3 * 0.5,
            (3, "v1"): 0.622459, (3, "v2"): 0.622459, (3, "v3"): 0.7 * 0.622459 + 0.3 * 0.5,
            (4, "v1"): 1.0, (4, "v2"): 0.924142, (4, "v3"): 0.7 * 0.924142 + 0.3}
    for key, p in want.items():
        assert got[key][0] == pytest.approx(p, abs=2e-6), key
        assert got[key][1] == ("fake" if p >= (0.95 if key[1] == "v2" else 0.5) else "genuine")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_accepted_line_is_scored(spark, request, which):
    base = request.getfixturevalue(which)
    accepted = {r["upload_id"] for r in SV.check_upload_files(spark, base).where("accepted").collect()}
    lines = {(r["upload_id"], r["line_no"]): r["text"] or "" for r in read_table(spark, base, "upload_rows").collect()}
    results = SV.score_upload_batch(spark, base).collect()
    assert {(r["upload_id"], r["line_no"]): r["text"] for r in results} == {k: t for k, t in lines.items() if k[0] in accepted}
    assert all((r["fake_probability"] >= r["threshold"]) == (r["label"] == "fake") for r in results
               if abs(r["fake_probability"] - r["threshold"]) > 0.01)


def test_result_csv_keeps_texts(spark, tmp_path):
    # Made-up texts that a careless CSV writer changes.
    texts = ["  spaces  ", 'say "hi", ok', "line\nbreak", "a,b", "back\\slash"]
    rows = [(1, i, t, "fake", 90.0, 90.0, 50.0, "m") for i, t in enumerate(texts)]
    results = spark.createDataFrame(rows, "upload_id long, line_no long, text string, label string, fake_probability double, "
                                          "fake_percent double, threshold double, model_version string")
    checks = spark.createDataFrame([(1, "a.csv", True, None)], "upload_id long, file_name string, accepted boolean, error string")
    paths = SV.write_upload_results(results, checks, str(tmp_path / "out"))
    with open(glob.glob(paths["results"] + "/upload_id=1/*.csv")[0], newline="") as file:
        assert [r["text"] for r in csv.DictReader(file)] == texts


def test_check_upload_rules(spark):
    rows = [
        (1, None, ["text"], "v1"), (2, "", ["text"], None), (3, "a.txt", ["text"], None),
        (4, "a.CSV", ["Text"], None), (5, "a.Csv", ["text", "rating"], " V2 "),
        (6, "a.csv", ["text"], "v9"), (7, "a.csv", ["text"], "phase1-v3"), (8, "a.csv.bak", ["text"], None),
        (9, "b.csv", ["review", "text"], "   "),
    ]
    uploads = spark.createDataFrame(rows, "upload_id long, file_name string, header array<string>, model_version string")
    uploads = uploads.withColumn("uploaded_at", F.current_timestamp())
    lines = spark.createDataFrame([(5, 1), (5, 1), (5, 2)], "upload_id long, line_no long")
    got = {r["upload_id"]: (r["accepted"], r["error"], r["bundle"], r["lines"])
           for r in SV.upload_checks(uploads, lines).collect()}
    assert got[1] == (False, "Please choose a CSV file", None, 0)
    assert got[2] == (False, "Please choose a CSV file", None, 0)
    assert got[3] == (False, "Only CSV files are supported", None, 0)
    assert got[4] == (False, "CSV must contain a text column", None, 0)
    assert got[5] == (True, None, "v2", 2)
    assert got[6] == (False, "model_version must be 'v1', 'v2', or 'v3'", None, 0)
    assert got[7] == (True, None, "v3", 0)
    assert got[8] == (False, "Only CSV files are supported", None, 0)
    assert got[9] == (True, None, "v3", 0)


def test_vote_rules(spark):
    rows = [(1, "v1", "fake"), (1, "v2", "genuine"), (1, "v3", "fake"),
            (2, "v1", "genuine"), (2, "v2", "genuine"), (2, "v3", "genuine")]
    df = spark.createDataFrame(rows, "request_id long, bundle string, label string")
    got = {r["request_id"]: r for r in SV.vote(df).collect()}
    assert (got[1]["disagreement"], got[1]["majority_label"], got[1]["recommendation"]) == (True, "fake", "manual_review")
    assert (got[2]["disagreement"], got[2]["majority_label"], got[2]["recommendation"]) == (False, "genuine", "genuine")


def test_json_encoding_round_trips(spark):
    # Made-up cell values with quotes, backslashes and control characters.
    texts = ['plain', 'say "hi"', 'back\\slash', 'line\nbreak\r\ttab', 'bell\x07 nul\x00 esc\x1b', 'Très 👍', '']
    df = spark.createDataFrame([(t, float(i) * 12.5) for i, t in enumerate(texts)], "t string, p double")
    out = df.select("t", "p", json_string(F.col("t")).alias("js"), json_number(F.col("p")).alias("jn")).collect()
    for r in out:
        assert json.loads(r["js"]) == r["t"]
        assert json.loads(r["jn"]) == r["p"]
        assert not r["jn"].endswith(".0")
    assert out[1]["js"] == '"say \\"hi\\""'
    assert out[4]["js"] == '"bell\\u0007 nul\\u0000 esc\\u001b"'


def test_download_lines_decode(spark, sf001):
    res = {(r["upload_id"], r["line_no"]): r for r in SV.score_upload_batch(spark, sf001).collect()}
    for r in SV.download_results_csv(spark, sf001).collect():
        fields = json.loads("[" + r["csv_line"] + "]")
        src = res[(r["upload_id"], r["line_no"])]
        assert fields == [src["text"], src["label"], src["fake_probability"]]


def test_batch_writers(spark, sf001, tmp_path):
    uploads = read_table(spark, sf001, "uploads")
    rows = read_table(spark, sf001, "upload_rows")
    results = SV.score_upload_batch(spark, sf001)
    checks = SV.upload_checks(uploads, rows)
    paths = SV.write_upload_results(results, checks, str(tmp_path / "out"))
    accepted = [r["upload_id"] for r in checks.where("accepted").collect()]
    with_lines = {r["upload_id"] for r in results.select("upload_id").distinct().collect()}
    folders = glob.glob(paths["results"] + "/upload_id=*")
    assert len(folders) == len(with_lines) and with_lines <= set(accepted)
    for f in folders:
        assert len(glob.glob(f + "/*.csv")) == 1
        header = open(glob.glob(f + "/*.csv")[0]).readline().strip()
        assert header == "text,label,fake_probability,fake_percent,threshold,model_version"
    dl = SV.write_download_files(SV.download_lines(results), str(tmp_path / "dl"))
    for f in glob.glob(dl + "/upload_id=*"):
        files = glob.glob(f + "/*.txt")
        assert len(files) == 1
        assert open(files[0]).readline().strip() == "text,label,fake_probability"


@pytest.mark.parametrize("job", [
    SV.blend_scores,
    SV.linear_model_scores,
    SV.score_requests_batch,
    SV.upload_summary,
])
def test_texts_are_split_into_terms_once(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[a-z0-9]{2,}") == 1


def test_terms_are_counted_without_interpreted_lambdas(spark, sf0001):
    texts = spark.createDataFrame([("Good good, good FOOD a!",), ("x",), (None,), ("www.a.com 42 42",)], "text string")
    counted = texts.select(term_counts("text").alias("terms"))
    assert [[tuple(t) for t in r["terms"]] for r in counted.collect()] == [
        [("food", 1), ("good", 3), ("good food", 1), ("good good", 2)], [], [], [("42", 2), ("42 42", 1)]]
    assert "lambda" not in counted._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [
    SV.linear_model_scores,
    SV.upload_summary,
])
def test_texts_are_scored_without_negated_classes(spark, sf0001, job):
    # Java takes six times as long over them as over the same characters written as ranges.
    assert "[^a-z0-9" not in job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
