"""Bounded samples of labelled texts, on which the text classifiers are trained."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the crc32 of its id as text, modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[pa.Array, pa.Array]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class.

    ``labels`` has (doc_id, label). The sample is a fixed pseudo-random one, so only its ids, at most
    2 * ``per_class``, are sent to all executors and only its texts reach the caller. Of a repeated id
    the largest label and one text count.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    order = F.xxhash64(F.lit(5), "doc_id")
    picked = known.where("label = 0").orderBy(order).limit(per_class).union(known.where("label = 1").orderBy(order).limit(per_class))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id").toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("text", "ascending")]).group_by("doc_id", use_threads=False) \
        .aggregate([("text", "first"), ("label", "first")])
    return found["text_first"].combine_chunks(), found["label_first"].combine_chunks()
