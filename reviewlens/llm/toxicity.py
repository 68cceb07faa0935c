"""Toxicity scores from subword-bag embeddings.

A word is the bag of its character n-grams, each with an embedding. The embeddings of a few
neighbouring words are averaged and go into a linear softmax, so a misspelt or inflected insult shares
most of its n-grams with the known one. A text is as toxic as its most toxic place, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.labelled import fold, training_sample
from reviewlens.llm.tables import read_documents
from reviewlens.llm.textbytes import chunks, hash_spans, mix, row_bounds, word_spans

BUCKETS, DIMENSIONS, WINDOW, SIZES = 1 << 18, 8, 3, (3, 4, 5, 6)


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of every word, marked at both ends, and where each word's n-grams begin."""
    lengths = ends - starts + 2
    before = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(starts)), lengths)
    place = np.arange(len(word)) - before[word]
    inner = (place > 0) & (place < lengths[word] - 1)
    codes = np.where(place == 0, 1, 2).astype(np.uint64)
    letters = data[(starts[word] + place - 1)[inner]].astype(np.uint64)
    codes[inner] = np.where((letters >= 65) & (letters <= 90), letters + np.uint64(32), letters)
    grams, owners = [], []
    for n in SIZES:
        full = np.flatnonzero(place + n <= lengths[word])
        value = np.full(len(full), n, np.uint64)
        for k in range(n):
            value = value * np.uint64(1099511628211) + codes[full + k]
        grams.append(mix(value) % np.uint64(BUCKETS))
        owners.append(word[full])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(grams)[order].astype(np.int64), np.searchsorted(owners[order], np.arange(len(starts)))


def _all_subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at_once: int = 1 << 13) -> tuple[np.ndarray, np.ndarray]:
    """``subwords`` of many words in little memory."""
    grams, begins, size = [np.empty(0, np.int32)], [np.empty(0, np.int64)], 0
    for k in range(0, len(starts), at_once):
        found, begin = subwords(data, starts[k:k + at_once], ends[k:k + at_once])
        grams.append(found.astype(np.int32))
        begins.append(begin + size)
        size += len(found)
    return np.concatenate(grams), np.concatenate(begins)


@dataclass
class Model:
    """``weights``: what each n-gram adds to the toxic side of the softmax; ``bias``: an empty text's."""
    weights: np.ndarray
    bias: float

    def probability(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logits + self.bias, -50, 50)))


def _window_means(values: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the values of every word and its followers within its row, and the number of words."""
    last = np.minimum(np.arange(len(values)) + WINDOW, row_bounds(rows, count)[1:][rows])
    sums = np.concatenate([[0.0], np.cumsum(values)])
    size = last - np.arange(len(values))
    return (sums[last] - sums[:-1]) / size, size


def _highest(means: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Position of the highest mean of every row; -1 for rows without words."""
    bounds = row_bounds(rows, count)
    some = bounds[1:] > bounds[:-1]
    highest = np.zeros(count)
    if some.any():
        highest[some] = np.maximum.reduceat(means, bounds[:-1][some])
    places = np.flatnonzero(means == highest[rows])
    best = np.full(count, -1)
    best[rows[places[::-1]]] = places[::-1]
    return best


def train(texts: pa.Array, labels: pa.Array, steps: int = 40, rate: float = 0.5, seed: int = 3) -> Model:
    """Fit embeddings and softmax together on whole texts with 0/1 labels.

    Each step takes the place of every text that the model finds most toxic and moves the embeddings and
    softmax weights of its words. The first places come from how much oftener n-grams occur in toxic texts.
    """
    y = labels.to_numpy(zero_copy_only=False).astype(int)
    flat, offsets = next(chunks(texts, 1 << 62))[1:] if len(texts) else (np.empty(0, np.uint8), np.zeros(1, np.int64))
    starts, ends, rows = word_spans(flat, offsets)
    if not len(starts) or y.min() == y.max():
        return Model(np.zeros(BUCKETS), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))))
    _, first, word = np.unique(hash_spans(flat, starts, ends, lower=True), return_index=True, return_inverse=True)
    grams, begin = _all_subwords(flat, starts[first], ends[first])
    sizes = np.diff(np.append(begin, len(grams)))
    score = lambda weights: np.add.reduceat(weights[grams], begin) / sizes

    seen = [np.bincount(grams, np.repeat(np.bincount(word[y[rows] == c], minlength=len(first)), sizes), BUCKETS) for c in (0, 1)]
    share = [(s + 3) / (s.sum() + 3 * BUCKETS) for s in seen]
    values = score(np.log(share[1] / share[0]))

    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = random.normal(0, 1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    squares = [np.full(BUCKETS, 1e-8), np.full(softmax.shape, 1e-8), np.full(2, 1e-8)]
    # An empty text is a bag without n-grams and is not toxic.
    target = np.eye(2)[np.append(y, 0)]
    balance = np.append(np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())), 0.1)
    for _ in range(steps):
        means, size = _window_means(values[word], rows, len(y))
        best = _highest(means, rows, len(y))
        bags = np.flatnonzero(best >= 0)
        at = best[bags]
        owner = np.repeat(bags, size[at])
        words = word[np.repeat(at - (np.cumsum(size[at]) - size[at]), size[at]) + np.arange(len(owner))]
        share_of_word = 1 / (np.repeat(size[at], size[at]) * sizes[words])
        count = sizes[words]
        place = np.repeat(begin[words] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        gram, bag, part = grams[place], np.repeat(owner, count), np.repeat(share_of_word, count)
        mean = np.stack([np.bincount(bag, part * embedding[gram, d], len(y) + 1) for d in range(DIMENSIONS)], 1)
        logits = mean @ softmax + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        error = (p / p.sum(1, keepdims=True) - target) * balance[:, None]
        back = error @ softmax.T
        moves = np.stack([np.bincount(gram, part * back[bag, d], BUCKETS) for d in range(DIMENSIONS)], 1)
        for values_, move, past in ((embedding, moves, squares[0]), (softmax, mean.T @ error, squares[1]), (bias, error.sum(0), squares[2])):
            past += (move ** 2).sum(1) if past.ndim < move.ndim else move ** 2
            values_ -= rate * move / np.sqrt(past if past.ndim == move.ndim else past[:, None])
        values = score(embedding @ (softmax[:, 1] - softmax[:, 0]))
    return Model(embedding @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of every text that its most toxic place is toxic."""
    found = []
    for _, data, offsets in chunks(texts):
        count = len(offsets) - 1
        starts, ends, rows = word_spans(data, offsets)
        logits = np.zeros(count)
        if len(starts):
            _, first, word = np.unique(hash_spans(data, starts, ends, lower=True), return_index=True, return_inverse=True)
            grams, begin = subwords(data, starts[first], ends[first])
            values = np.add.reduceat(model.weights[grams], begin) / np.diff(np.append(begin, len(grams)))
            means, _ = _window_means(values[word], rows, count)
            bounds = row_bounds(rows, count)
            some = bounds[1:] > bounds[:-1]
            logits[some] = np.maximum.reduceat(means, bounds[:-1][some])
        found.append(model.probability(logits))
    return np.concatenate(found) if found else np.empty(0)


def scored(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` (text and any other columns) with the toxicity of every text in column ``name``.

    Null texts count as empty; both get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(score_texts(batch.column("text"), shared.value), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, name])
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def trained_model(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> Model:
    """Model from a sample of at most ``per_class`` toxic and as many harmless labelled documents."""
    return train(*training_sample(docs, labels, per_class))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with a quarter of the labels held out."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = trained_model(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    return scored(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
