"""Shared helpers: run SQL in DuckDB over parquet tables and compare with Spark results."""

import math
import os

import duckdb

TABLES = ["review_rows", "score_requests", "uploads", "upload_rows", "corpus_files", "cg_or_rows",
          "holdout_scores", "model_weights", "model_settings"]


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_result, digits=9, key=None):
    cols, expected = duck_result
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in rows_of(spark_df)), key=repr)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
