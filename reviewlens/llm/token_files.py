"""Tokenise a corpus and keep the ids in compressed files that can be decoded in parallel.

The files are a Parquet table of blocks, so Spark commits them safely when executors are lost and any
reader can split them. A block holds whole consecutive documents: their ids, their lengths, and the ids
of all of them as one rANS run (see ``rans``). All blocks share one frequency table, counted over the
whole corpus and stored beside them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import rans
from reviewlens.llm.tables import read_documents, stored
from reviewlens.llm.textbytes import chunks, hash_spans, word_spans
from reviewlens.llm.word_cache import WordCache, one_after_the_other
from reviewlens.session import job_dir

#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 18


#: Marks at which a word may be cut; the tokenizer never joins them with ASCII letters or digits.
_IS_MARK = np.isin(np.arange(256), list(b'.,;:!?"()-'))
_IS_PLAIN = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])


def _cut_at_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple:
    """Spans and rows of the parts of every word between plain characters and marks."""
    mark, plain = _IS_MARK[data], _IS_PLAIN[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = (mark[1:] & plain[:-1]) | (plain[1:] & mark[:-1])
    begins[starts] = True
    parts = np.flatnonzero(begins)
    word = np.searchsorted(starts, parts, "right") - 1
    return parts, np.minimum(np.append(parts[1:], len(data)), ends[word]), rows[word]


@lru_cache(1)
def _encoder(tokenizer: str) -> tuple:
    """The tokenizer and the ids of words met so far, which later tasks of a Python worker use again."""
    from tokenizers import Tokenizer
    return Tokenizer.from_str(tokenizer), WordCache()


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every text of ``docs`` (doc_id, text).

    ``tokenizer`` is the content of a tokenizer file that lower-cases texts and whose tokens never cross
    white space or hold both letters and marks. So every word is encoded once and looked up from then on. ``end_id`` closes each document, also a null or
    empty one, which has no other id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, cache = _encoder(shared.value)
        for batch in batches:
            for first, data, offsets in chunks(batch.column("text"), 4 << 20):
                starts, ends, rows = _cut_at_marks(data, *word_spans(data, offsets))
                raw = data.tobytes()
                encode = lambda new: one_after_the_other([e.ids for e in encoder.encode_batch_fast(
                    [raw[starts[k]:ends[k]].decode() for k in new], add_special_tokens=False)])
                flat, sizes = cache.values(hash_spans(data, starts, ends, lower=True), encode)
                count = len(offsets) - 1
                lengths = np.bincount(rows, sizes, count).astype(np.int64)
                after = np.cumsum(lengths)
                ids = np.insert(flat.astype("<u4"), after, end_id).tobytes()
                bounds = 4 * np.concatenate([[0], after + np.arange(1, count + 1)])
                column = pa.Array.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, count), column.cast(pa.binary())], ["doc_id", "ids"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, ids binary")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            counts = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
            if len(counts) > len(total):
                counts[:len(total)] += total
                total = counts
            else:
                total[:len(counts)] += counts
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (doc_id, ids) to the new folder ``path`` in ascending doc_id order, null first.

    The frequency table has one row per id of the vocabulary; it goes through the driver.
    """
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    totals[counts["id"]] = counts["n"]
    table = rans.frequency_table(totals)
    spark.createDataFrame([(table.astype("<i8").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(f"{path}/table")
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, docs, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in held]
            payload = rans.encode(np.frombuffer(b"".join(held), "<u4"), shared.value)
            values = [[part], [start], [docs], [lengths], [payload]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (
                pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
                ["part", "start", "doc_ids", "lengths", "payload"])
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                docs.append(doc)
                held.append(ids.as_py())
                size += len(held[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    start, docs, held, size = start + size, [], [], 0
        if held:
            yield block()
    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(
        run, "part int, start long, doc_ids array<long>, lengths array<long>, payload binary") \
        .write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids before the document in the whole corpus) and ids of every written document."""
    table = np.frombuffer(spark.read.parquet(f"{path}/table").first()["frequencies"], "<i8")
    shared = spark.sparkContext.broadcast(table)
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = rans.decode(batch.column("payload")[k].as_py(), shared.value)
                lengths = batch.column("lengths")[k].values.to_numpy()
                ends = np.cumsum(lengths)
                bounds = pa.py_buffer((4 * np.concatenate([[0], ends])).astype(np.int64))
                column = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, bounds, pa.py_buffer(ids.astype("<u4").tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[k].values, pa.array(batch.column("start")[k].as_py() + ends - lengths), column.cast(pa.binary())],
                    ["doc_id", "start", "ids"])
    return blocks.join(parts, "part").select(
        (F.col("start") + F.col("before")).alias("start"), "doc_ids", "lengths", "payload") \
        .mapInArrow(run, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each document as it is read back from them."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = job_dir(spark, "token-files") + "/files"
    write_token_files(stored(token_ids(read_documents(spark, tables_dir), tokenizer, 2), "token-ids"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
