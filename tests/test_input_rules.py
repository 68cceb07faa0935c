"""Literal cases of number, label, upload and request rules."""

import json
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import text as TX
from reviewlens.functions import values as V
from reviewlens.functions.json_text import json_string
from reviewlens.operators.requests import validate_requests
from reviewlens.operators.uploads import check_uploads


def test_cells(spark):
    cells = ["5", " 4.5", "5d", "5f", "inf", "five", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in df.select(V.decimal_or_zero("c")).collect()] == [5, 4.5, 0, 0, float("inf"), 0, 0]
    assert [r[0] for r in df.select(V.numeric_or_null("c")).collect()] == [5, 4.5, None, None, float("inf"), None, None]


def test_labels(spark):
    cells = {"fake\t": 1, "3000000000": None, " Real ": 0, "1_0": 10, "-1": -1, "TRUE": 1, "1.0": None, "unknown": None}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in df.select(V.normalize_label("c")).collect()] == list(cells.values())


@pytest.mark.parametrize("body, status, verified", [
    ('{"text":"a","text":"b"}', 200, 0),
    ('{"text":"ok"} trailing', 400, None),
    ('{"text":"ok"} {"text":"more"}', 400, None),
    ('{"text":"ok"}, {"text":"more"}', 400, None),
    (' {"text":"ok"} \n', 200, 0),
    ('{"text":"ok","verified_purchase":1e30}', 200, 2 ** 63 - 1),
    ('{"text":"ok","verified_purchase":12345678901234567890}', 200, 2 ** 63 - 1),
    ('{"text":"ok","verified_purchase":1.9}', 200, 1),
    ('{"text":"ok","verified_purchase":"1.5"}', 400, None),
    ('{"text":"ok","rating":null}', 400, None),
    ("[]", 400, None), ("", 400, None), (None, 400, None), ("null", 400, None), ('{"text":" "}', 400, None),
])
def test_request_bodies(spark, body, status, verified):
    row = validate_requests(spark.createDataFrame([(body, "predict")], "body string, endpoint string")).first()
    assert (row["status"], row["verified_purchase"]) == (status, verified)


def test_uploads(spark):
    rows = [(1, "a.csv", ["text"], "\tV2\n"), (2, "a.csv", [None, "Text"], None), (3, "a.CSV", ["text", None], "")]
    df = spark.createDataFrame(rows, "upload_id long, file_name string, header array<string>, model_version string") \
        .withColumn("uploaded_at", F.lit(None).cast("timestamp"))
    assert [(r["accepted"], r["bundle"]) for r in check_uploads(df).orderBy("upload_id").collect()] == [(True, "v2"), (False, None), (True, "v3")]


@pytest.mark.parametrize("version, bundle", [
    ("false", "v3"), ("0", "v3"), ("0.0", "v3"), ("-0.0", "v3"), ("[]", "v3"), ("{}", "v3"), ("null", "v3"), ('""', "v3"), ('" Phase1-V1 "', "v1"),
    ("true", None), ("1", None), ("[0]", None), ("[null]", None), ('{"a":0}', None), ('" "', None), ('"0"', None),
])
def test_model_versions(spark, version, bundle):
    row = validate_requests(spark.createDataFrame([('{"text":"a","model_version":%s}' % version, "predict")], "body string, endpoint string")).first()
    assert (row["status"], row["bundle"]) == (200 if bundle else 400, bundle)


def test_json_strings(spark):
    text = "".join(map(chr, range(0x21))) + '"\\/é\x7f🙂'
    encoded = spark.createDataFrame([(text,)], "t string").select(json_string("t")).first()[0]
    assert encoded == json.dumps(text, ensure_ascii=False)


def test_cleaned_texts(spark):
    # Every character up to U+3100 between letters, singly and doubled, against the same rules written in Python.
    chars = [chr(c) for c in range(0x3100)]
    texts = [f" a{c}b {c}{c}C http{c}D{c}" for c in chars] + ["", " ", "see www.x.y/z now", "It's 5 o'clock!?"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", F.lower("text").alias("lower"), TX.clean_for_split("text").alias("split"), TX.clean_for_model("text").alias("model"),
        TX.word_count(TX.clean_for_model("text")).alias("words"), TX.count_chars("text", r"\p{IsUppercase}").alias("upper")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["split"] == " ".join(r["lower"].split())
        model = re.sub("[^a-z0-9!?']+", " ", re.sub(r"http\S+|www\.\S+", " ", r["lower"])).strip()
        assert (r["model"], r["words"]) == (model, len(model.split()))
        # A character newer than one of the two Unicode tables may be a capital letter in only one of them.
        assert r["upper"] >= len(re.findall("[A-Z]", r["text"]))


def test_texts_are_cleaned_without_slow_classes(spark):
    # Java matches negated classes and Unicode properties several times slower than ranges.
    texts = spark.range(1).select(F.col("id").cast("string").alias("text"))
    plan = texts.select(TX.clean_for_model("text"), TX.clean_for_split("text"))._jdf.queryExecution().analyzed().toString()
    assert "(?U)" not in plan and "[^a-z" not in plan
