"""Approximate nearest neighbours over shifted Hilbert curves.

Vectors are projected to a few random directions at a time; each projection is shifted by a random
offset and ordered along a Hilbert curve. Near vectors are often near on a curve, and with several
curves most near pairs meet on one of them. Every curve is cut into ranges of about one hundredth of the
rows. A query is compared with all vectors of its own range and the neighbouring ones on every curve,
by the exact distance of the original vectors, and the best of all curves are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.hilbert import hilbert_keys

CURVES, DIMENSIONS, BITS, RANGES = 32, 8, 4, 100
#: Ranges have at least so many rows, and one task compares at most about PIECE of them.
LEAST, PIECE = 200, 20_000


class Curves:
    """Projections, cut points and pieces per range, fitted on a sample of the vectors."""

    def __init__(self, sample: np.ndarray, rows: int, seed: int = 19):
        random = np.random.default_rng(seed)
        size = sample.shape[1]
        self.directions = [np.linalg.qr(random.normal(size=(size, min(size, DIMENSIONS))))[0] for _ in range(CURVES)]
        self.scales = [6 * (sample @ d).std(0) + 1e-12 for d in self.directions]
        self.centers = [(sample @ d).mean(0) for d in self.directions]
        self.shifts = [random.uniform(0, 1, d.shape[1]) for d in self.directions]
        self.ranges = int(np.clip(rows // LEAST, 1, RANGES))
        keys = [self.keys(sample, c) for c in range(CURVES)]
        self.cuts = [np.quantile(k, np.arange(1, self.ranges) / self.ranges, method="lower") for k in keys]
        share = [np.bincount(np.searchsorted(c, k, "right"), minlength=self.ranges) / len(k) for c, k in zip(self.cuts, keys)]
        self.pieces = [np.maximum(1, np.ceil(s * rows / PIECE)).astype(int) for s in share]

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        place = (vectors @ self.directions[curve] - self.centers[curve]) / self.scales[curve] + 0.5
        cells = np.clip(place * (1 << BITS) + self.shifts[curve] - 0.5, 0, (1 << BITS) - 1).astype(np.int64)
        return hilbert_keys(cells, BITS)

    def place(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.cuts[curve], self.keys(vectors, curve), "right")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.values.slice(column.offsets[0].as_py(), column.offsets[-1].as_py() - column.offsets[0].as_py()) \
        .to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _dealt(curves: Curves):
    """Every vector once per curve in its range, and every query in the ranges that it searches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                vectors, ids = _matrix(part.column("vector")), part.column("vec_id").to_numpy()
                asking = np.flatnonzero(part.column("asks").to_numpy(zero_copy_only=False))
                for curve in range(CURVES):
                    at, pieces = curves.place(vectors, curve), curves.pieces[curve]
                    rows, ranges, parts, asks = [np.arange(len(at))], [at], [ids % pieces[at]], [np.zeros(len(at), bool)]
                    for step in (-1, 0, 1):
                        near = at[asking] + step
                        inside = (near >= 0) & (near < curves.ranges)
                        copies = pieces[near[inside]]
                        rows.append(np.repeat(asking[inside], copies))
                        ranges.append(np.repeat(near[inside], copies))
                        parts.append(np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies))
                        asks.append(np.ones(copies.sum(), bool))
                    rows = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), curve, np.int32)), pa.array(np.concatenate(ranges).astype(np.int32)),
                         pa.array(np.concatenate(parts).astype(np.int32)), pa.array(np.concatenate(asks)),
                         part.column("vec_id").take(rows), part.column("vector").take(rows)],
                        ["curve", "range", "piece", "asks", "vec_id", "vector"])
    return run


def _nearest(k: int):
    """The k nearest vectors of a piece for each of its queries."""
    def run(piece: pa.Table) -> pa.Table:
        asks = piece["asks"].to_numpy()
        ids, vectors = piece["vec_id"].to_numpy(), _matrix(piece["vector"].combine_chunks())
        theirs, others = ids[~asks], vectors[~asks]
        found = [], [], []
        if len(others):
            for query, vector in zip(ids[asks], vectors[asks]):
                distance = np.sqrt(((others - vector) ** 2).sum(1))
                distance[theirs == query] = np.inf
                near = np.flatnonzero(distance <= np.partition(distance, min(k, len(distance)) - 1)[min(k, len(distance)) - 1])
                near = near[np.lexsort((theirs[near], distance[near]))][:k]
                near = near[distance[near] < np.inf]
                for column, values in zip(found, (np.full(len(near), query), theirs[near], distance[near])):
                    column.append(values)
        query, other, score = (np.concatenate(c) if c else np.empty(0) for c in found)
        return pa.table({"query_id": pa.array(query.astype(np.int64)), "vec_id": pa.array(other.astype(np.int64)), "score": pa.array(score, pa.float64())})
    return run


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10, sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``vectors`` (vec_id, embedding) for which ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision; ties
    go to the smaller vec_id, and a vector with the query's own id is no candidate. Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do those without vec_id or of
    another length than most. Of a repeated vec_id the nearest row counts. Cut points are fitted on at
    most ``sample`` vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")) \
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(sound)
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == common["size"])
    fitted = _matrix(usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()["vector"].combine_chunks())
    dealt = usable.mapInArrow(_dealt(Curves(fitted, common["count"])),
                              "curve int, range int, piece int, asks boolean, vec_id long, vector array<double>")
    found = dealt.groupBy("curve", "range", "piece").applyInArrow(_nearest(k), "query_id long, vec_id long, score double") \
        .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
