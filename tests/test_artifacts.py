import os
import shutil

import pytest

from reviewlens.operators import scoring as S
from reviewlens.operators.artifacts import load_bundle, save_bundle
from reviewlens.plans import serving as SV
from reviewlens.sources.tables import read_table
from tests.helpers import rows_of


def test_roundtrip_all_identical(spark, sf001, tmp_path):
    out = SV.model_artifact_roundtrip(spark, sf001, str(tmp_path / "b")).collect()
    assert {r["bundle"] for r in out} == {"v1", "v2", "v3"}
    assert all(r["identical"] and r["rows_saved"] == r["rows_loaded"] for r in out)


def test_loaded_bundle_scores_the_same(spark, sf001, tmp_path):
    w, s = read_table(spark, sf001, "model_weights"), read_table(spark, sf001, "model_settings")
    save_bundle(w, s, "v3", str(tmp_path / "v3"))
    lw, ls = load_bundle(spark, str(tmp_path / "v3"))
    docs = spark.createDataFrame([(1, "v3", "Great product!!! Would buy again?", 5.0, 2.0, 1),
                                  (2, "v3", "", 0.0, 0.0, 0)],
                                 "k long, bundle string, text string, rating double, helpful_vote double, verified_purchase long")
    a = rows_of(S.score(docs, ["k"], w, s).select("k", "p"))
    b = rows_of(S.score(docs, ["k"], lw, ls).select("k", "p"))
    assert sorted(a) == sorted(b)


def test_missing_part_fails_clearly(spark, sf001, tmp_path):
    w, s = read_table(spark, sf001, "model_weights"), read_table(spark, sf001, "model_settings")
    path = str(tmp_path / "v1")
    save_bundle(w, s, "v1", path)
    shutil.rmtree(os.path.join(path, "scaling"))
    with pytest.raises(FileNotFoundError, match="scaling"):
        load_bundle(spark, path)
