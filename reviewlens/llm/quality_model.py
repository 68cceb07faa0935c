"""Text quality learned from document labels by attention over passages.

A document is a bag of passages of 64 words. Every passage is measured, encoded by a small layer and
gets a gated attention weight; the weighted sum of the encodings is scored. The labels only say whether
a document is good, and training finds out which passages decide it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.labelled import fold, training_sample
from reviewlens.llm.tables import read_documents
from reviewlens.llm.textbytes import chunks, hash_spans, row_bounds, word_spans

PASSAGE, ENCODED, GATES = 64, 12, 8

#: Kinds of bytes that are counted: capitals, digits, symbols, sentence marks, exclamations, other letters.
_KINDS = tuple(np.isin(np.arange(256), list(kind)) for kind in (
    range(65, 91), range(48, 58), b"#*$%&|<>=_~^@\\/+", b".,;:", b"!?", range(128, 256)))


def passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For runs of texts: the measurements of every passage, the passage's text, and the number of texts."""
    for _, data, offsets in chunks(texts):
        count = len(offsets) - 1
        starts, ends, rows = word_spans(data, offsets)
        if not len(starts):
            yield np.empty((0, len(_KINDS) + 6)), np.empty(0, int), count
            continue
        place = np.arange(len(starts)) - row_bounds(rows, count)[rows]
        first = np.flatnonzero(place % PASSAGE == 0)
        words = np.diff(np.append(first, len(starts)))
        hashes, lengths = hash_spans(data, starts, ends), ends - starts
        total = lambda values: np.add.reduceat(values.astype(float), first)
        chars = total(lengths)
        begin, end = starts[first], ends[np.append(first[1:], len(starts)) - 1]
        spans = np.stack([begin, end], 1).ravel()
        share = [np.add.reduceat(np.append(kind[data], False), spans, dtype=np.int64)[::2] / chars for kind in _KINDS]
        again = np.append(False, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
        mean = chars / words
        spread = np.sqrt(np.maximum(total(lengths ** 2) / words - mean ** 2, 0))
        yield np.stack([*share, total(again) / words, np.log(mean), spread / mean, total(lengths == 1) / words,
                        np.log(words), np.ones(len(first))], 1), rows[first], count


class Model:
    """Encoder, gated attention and scorer."""

    def __init__(self, features: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.center, self.scale = np.zeros(features), np.ones(features)
        size = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.parts = {"encoder": size(features, ENCODED), "tanh": size(ENCODED, GATES), "gate": size(ENCODED, GATES),
                      "attention": size(GATES), "scorer": size(ENCODED), "bias": np.zeros(1)}

    def forward(self, x: np.ndarray, bag: np.ndarray, count: int) -> dict:
        p = self.parts
        h = np.tanh((x - self.center) / self.scale @ p["encoder"])
        t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-h @ p["gate"]))
        weight = np.exp(np.clip((t * g) @ p["attention"], -30, 30))
        share = weight / np.bincount(bag, weight, count)[bag]
        mean = np.stack([np.bincount(bag, share * h[:, k], count) for k in range(ENCODED)], 1)
        score = 1 / (1 + np.exp(-np.clip(mean @ p["scorer"] + p["bias"], -50, 50)))
        return {"h": h, "t": t, "g": g, "share": share, "mean": mean, "score": score}

    def gradients(self, x: np.ndarray, bag: np.ndarray, y: np.ndarray, balance: np.ndarray) -> dict:
        p, f = self.parts, self.forward(x, bag, len(y))
        error = (f["score"] - y) * balance
        to_mean = error[:, None] * p["scorer"]
        gain = ((f["h"] - f["mean"][bag]) * to_mean[bag]).sum(1) * f["share"]
        to_t = gain[:, None] * p["attention"] * f["g"] * (1 - f["t"] ** 2)
        to_g = gain[:, None] * p["attention"] * f["t"] * f["g"] * (1 - f["g"])
        to_h = (f["share"][:, None] * to_mean[bag] + to_t @ p["tanh"].T + to_g @ p["gate"].T) * (1 - f["h"] ** 2)
        return {"encoder": ((x - self.center) / self.scale).T @ to_h, "tanh": f["h"].T @ to_t, "gate": f["h"].T @ to_g,
                "attention": (f["t"] * f["g"]).T @ gain, "scorer": f["mean"].T @ error, "bias": error.sum(keepdims=True)}


def train(texts: pa.Array, labels: pa.Array, steps: int = 400, rate: float = 0.03) -> Model:
    """Fit all parts together with Adam on whole texts with labels 1 (good) and 0."""
    y = labels.to_numpy(zero_copy_only=False).astype(float)
    x, bag, before = [], [], 0
    for features, rows, count in passages(texts):
        x.append(features), bag.append(rows + before)
        before += count
    model = Model(len(_KINDS) + 6)
    x, bag = (np.concatenate(x), np.concatenate(bag)) if x else (np.empty((0, len(_KINDS) + 6)), np.empty(0, int))
    if not len(x) or y.min() == y.max():
        model.parts["scorer"][:], model.parts["bias"][:] = 0, np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        return model
    model.center, model.scale = x.mean(0), x.std(0) + 1e-6
    model.center[-1], model.scale[-1] = 0, 1
    balance = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    first, second = ({k: np.zeros_like(v) for k, v in model.parts.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, gradient in model.gradients(x, bag, y, balance).items():
            first[k] += 0.1 * (gradient - first[k])
            second[k] += 0.01 * (gradient ** 2 - second[k])
            model.parts[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def scored(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` (text and any other columns) with the quality of every text in column ``name``.

    Null and blank texts have no passages; they get the score of an average encoding of zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.forward(x, bag, count)["score"] for x, bag, count in passages(batch.column("text"))]
            score = pa.array(np.concatenate(found) if found else np.empty(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, name])
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def trained_model(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> Model:
    """Model from a sample of at most ``per_class`` good and as many poor labelled documents."""
    return train(*training_sample(docs, labels, per_class))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with a third of the labels held out."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = trained_model(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    return scored(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
