"""Spelling variants against a comparison of all pairs of words."""

import os
import random
import re
from collections import Counter

import pytest

from reviewlens.llm.spelling import _advance, _trie, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(texts, least_letters=7):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= least_letters and c >= 2}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_made_up_words(spark):
    # Few letters, so that many words are near each other; chains of ever more frequent forms.
    choose = random.Random(5)
    words = ["".join(choose.choices("abcÉ", k=choose.randint(4, 9))) for _ in range(1500)]
    words += ["chained"] * 4000 + ["chaineds"] * 300 + ["chaindeds"] * 25 + ["chaindedss"] * 2 + ["É" * 3000, "é" + "É" * 2999, "É" * 2999] * 2
    texts = [" ".join(words[k::3]) for k in range(3)] + [None, "", "12 - x"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = spelling_variants(docs, least_letters=4)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(texts, 4)
    assert {r[2] for r in rows if r[0] == "chaindedss"} == {"chained"}


def test_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).limit(60)
    texts = [r["text"] for r in docs.collect()]
    assert {tuple(r) for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()} == expected(texts)


@pytest.mark.parametrize("text", [None, "one word", "repeated repeated"])
def test_few_words(spark, text):
    got = [tuple(r) for r in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()]
    assert got == ([("repeated", None, "repeated", 2, 0, None)] if text == "repeated repeated" else [])


def test_words_are_not_broadcast(spark):
    # Made-up words; their number must not matter for the memory of Spark's driver.
    words = spark.createDataFrame([("repeated", 30), ("repeatd", 2)], "word string, n long").select("word", "n")
    edges, states = _trie(words)
    docs = spark.createDataFrame([("repeated " * 30 + "repeatd repeatd",)], "text string")
    for table in (_advance(states, edges), spelling_variants(docs)):
        assert "BroadcastHashJoin" not in table._jdf.queryExecution().executedPlan().toString()
