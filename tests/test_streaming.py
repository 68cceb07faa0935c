import os

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import serving as SV
from reviewlens.sources.tables import read_table, table_path
from reviewlens.streaming import requests as RS
from reviewlens.streaming import uploads as US
from tests.helpers import rows_of


def _split_into_files(spark, df, folder, parts, key):
    """Write ``df`` as ``parts`` parquet files, one folder per part, to feed a stream in steps."""
    out = []
    for i in range(parts):
        part = df.where(F.abs(F.hash(key)) % parts == i)
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _feed(src_paths, table_dir):
    """Move one written part into the stream's source folder (files appear atomically)."""
    os.makedirs(table_dir, exist_ok=True)
    for p in src_paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.rename(os.path.join(p, f), os.path.join(table_dir, f"{os.path.basename(p)}-{f}"))


def test_request_stream_equals_batch_after_restart(spark, sf001, tmp_path):
    base = str(tmp_path / "tables")
    raw = read_table(spark, sf001, "score_requests")
    # Deliver some requests twice, in different parts, as the log does.
    raw = raw.unionByName(raw.where(F.col("request_id") % 7 == 0))
    parts = _split_into_files(spark, raw.withColumn("k", F.monotonically_increasing_id()),
                              str(tmp_path / "staging"), 4, "k")
    src = table_path(base, "score_requests")
    for t in ("model_weights", "model_settings"):
        read_table(spark, sf001, t).write.parquet(table_path(base, t))
    out = str(tmp_path / "out")
    _feed(parts[:2], src)
    first = RS.score_request_stream(spark, base, out, max_files_per_trigger=1)
    n_first = first.count()
    _feed(parts[2:], src)
    final = RS.score_request_stream(spark, base, out, max_files_per_trigger=1)
    assert final.count() >= n_first
    batch = SV.score_requests_batch(spark, sf001)
    got = sorted(rows_of(final.select(*RS.SCORED_COLUMNS)))
    want = sorted(rows_of(batch.select(*RS.SCORED_COLUMNS)))
    assert got == want
    q = RS.read_quarantine(spark, out)
    assert q.count() == SV.validate_score_requests(spark, sf001).where("status <> 200").count()


def test_upload_stream_equals_batch_after_restart(spark, sf001, tmp_path):
    base = str(tmp_path / "tables")
    for t in ("model_weights", "model_settings"):
        read_table(spark, sf001, t).write.parquet(table_path(base, t))
    up = _split_into_files(spark, read_table(spark, sf001, "uploads"), str(tmp_path / "s_up"), 3, "upload_id")
    rows = read_table(spark, sf001, "upload_rows")
    rows = rows.unionByName(rows.where(F.col("line_no") == 1))
    lr = _split_into_files(spark, rows.withColumn("k", F.monotonically_increasing_id()).drop("k"),
                           str(tmp_path / "s_rows"), 3, "line_no")
    out = str(tmp_path / "out")
    # Lines first, their uploads later: the join must wait for them.
    _feed(lr[:2], table_path(base, "upload_rows"))
    _feed(up[:1], table_path(base, "uploads"))
    US.score_upload_stream(spark, base, out)
    _feed(lr[2:], table_path(base, "upload_rows"))
    _feed(up[1:], table_path(base, "uploads"))
    final = US.score_upload_stream(spark, base, out)
    got = sorted(rows_of(final))
    want = sorted(rows_of(SV.score_upload_batch(spark, sf001).select(*US.RESULT_COLUMNS)))
    assert got == want
    rejected = {r["upload_id"] for r in US.read_rejected(spark, out).collect()}
    assert rejected == {r["upload_id"] for r in SV.check_upload_files(spark, sf001).where("not accepted").collect()}


def test_request_files_keep_equal_bodies(spark, tmp_path):
    # Made-up request bodies.
    from reviewlens.sources.files import read_requests_stream
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_text('{"text": "good"}\n{"text": "good"}\r\n\n{"text": "bad"}\n')
    (tmp_path / "in" / "b.jsonl").write_text('{"text": "good"}')
    stream = read_requests_stream(spark, str(tmp_path / "in")).writeStream.format("parquet") \
        .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "out"))
    stream.awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(r["body"] for r in rows) == ['{"text": "bad"}'] + 3 * ['{"text": "good"}']
    assert len({r["request_id"] for r in rows}) == 4
