"""Corpus operators on small made-up rows: nulls, blanks, copies, repeated rows, clashing columns."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import (licenses, mixture, nearest_vectors, quality_rules, rans,
                            sentencepiece_codec, toxicity)

WORDS = " ".join(f"word{k}" for k in range(40))
ROWS = [(1, WORDS, "b", 0), (2, WORDS.upper(), "b", 0), (3, WORDS + " more", "a", 0), (3, WORDS + " more", "a", 0),
        (4, "quite another text of a few words\n" + WORDS, None, 0), (5, None, None, 0), (6, "", "a", 0), (7, " \n ", "a", 0),
        (None, "one", None, 0)]
SCHEMA = "doc_id long, text string, source string, row_key int"


def made_up_words(random, count):
    return ["".join(random.choice(list("abcdefghijklmnop"), 6)) for _ in range(count)]


def test_mixture_meets_targets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id % 7))").alias("text"),
                                    F.expr("case when id % 3 = 0 then null when id % 50 = 1 then 'a' else 'b' end").alias("source"))
    plan = mixture.mix_sources(docs).groupBy("source", "source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert sum(r["target"] for r in plan) == pytest.approx(1.5 * sum(r["source_size"] for r in plan))
    assert all(abs(r["taken"] - r["target"]) <= 6 and r["target"] <= 2 * r["source_size"] for r in plan)


def test_quality_measures(spark):
    text = "a b c d e\na b c d e\nx # y"
    got = {r["doc_id"]: r for r in quality_rules.ledger(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    assert [got[1][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [13, 13, 1, 1, 10]
    assert got[2]["n_words"] == 0 and got[2]["failed"] & 1


def test_licenses(spark):
    rows = [(1, "Under the MIT License. CC-BY-NC, under the mit license"), (2, "Licensed under the Apache License, Version 2.0"), (3, None)]
    _, places = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["first_word"] for r in places.where("base and label = 'mit'").collect()) == [0, 7]
    assert {r["label"] for r in places.where("kept").collect()} == {"mit", "cc-by-nc", "apache-2"}


def test_wrapped_rights_statement(spark):
    docs = spark.createDataFrame([(1, "(c) Example. All rights\n * reserved."), (2, "All  rights  reserved")], "doc_id long, text string")
    _, places = licenses.scan_licenses(docs)
    assert [r["label"] for r in places.where("kept").collect()] == ["all-rights-reserved"] * 2


def test_nearest_vectors(spark):
    values = np.random.default_rng(1).normal(size=(60, 5))
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + [(100, None), (101, [0.0] * 5), (102, [1.0, None, 0.0, 0.0, 0.0]), (103, [float("nan")] * 5)]
    got = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 3).collect()
    for query in (0, 20, 40):
        order = np.argsort(np.linalg.norm(values - values[query], axis=1))[1:4]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query] == order.tolist()


def test_token_runs_round_trip():
    for size in (0, 1, 700, 200_000):
        ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), 5000).astype(np.uint32)
        table = rans.frequency_table(np.bincount(ids, minlength=2))
        assert (rans.decode(rans.encode(ids, table), table) == ids).all()


def test_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = ["the", "naïve", "漢字", "a" * 300, "🙂x", "thinginghere", "--", "tab\there"]
    flat, sizes = sentencepiece_codec.encode_words([" " + w for w in words], sentencepiece_codec.load_vocabulary(path))
    assert [part.tolist() for part in np.split(flat, np.cumsum(sizes)[:-1])] == SentencePieceProcessor(model_file=path).encode(words)


def test_toxicity_knows_unseen_endings():
    # Made-up insults: the scored endings do not occur in training.
    random = np.random.default_rng(0)
    plain = lambda: " ".join(random.choice(["the", "house", "stands", "near", "water", "again"], 30))
    texts = [plain() + (f" grumpfer{k % 9}" if k % 2 else "") for k in range(400)]
    model = toxicity.train(pa.array(texts), pa.array([k % 2 for k in range(400)]))
    low, high, empty = toxicity.score_texts(pa.array([plain(), plain() + " grumpferous", None]), model)
    assert low < 0.3 < high and empty < 0.3


def test_token_ids_equal_the_library(spark):
    from tokenizers import Tokenizer
    from reviewlens.llm.token_files import token_ids
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["it's <|endoftext|> (éa) x-y's A.'B \"Q\" -a'll", "", "a.b,c  \n(D) 12.5% naïve—so", " \t", "é. (é) 漢字, ok"]
    with open(path, encoding="utf-8") as file:
        found = token_ids(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file.read(), 2)
    library = Tokenizer.from_file(path)
    for r in found.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2]


def test_encoding_equals_the_library_and_decodes(spark):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Two  spaces, a\nline feed", " leading", "", None, "漢字 🙂 naïve\t", "x" * 500, "▁ mark", "  ", "\n"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id int, text string, decoded_ int")
    vocabulary = sentencepiece_codec.load_vocabulary(path)
    got = sentencepiece_codec.decoded(sentencepiece_codec.encoded(docs, vocabulary), vocabulary).collect()
    library = SentencePieceProcessor(model_file=path)
    for r in got:
        assert r["ids"] == library.encode(texts[r["doc_id"]] or "") and r["decoded"] == (texts[r["doc_id"]] or "").replace("▁", " ")
    broken = spark.createDataFrame([([int(vocabulary.byte_ids[0xC3]), 300],), ([],), (None,)], "ids array<int>")
    texts = [r["decoded"] for r in sentencepiece_codec.decoded(broken, vocabulary).collect()]
    assert texts[0].startswith("\N{REPLACEMENT CHARACTER}") and texts[1:] == ["", ""]
