"""Group spelling variants: words one letter apart, and the common form that each stands for.

The words form a trie, stored as a table of edges: (node, label, child), where a label spans all letters
up to the next node at which words part. A frontier of states (word, rest, node, edits) is joined with
the edges level by level. A state may leave its word once, by one letter more, less or other; what
arrives at the end of another word with one edit has found a neighbour.

The letter that differs lies in the first or in the second half of a word, so the other half is the same.
Each word therefore starts at the node of its first half, and once more, in a trie of reversed words, at
the node of its second half. No state ever stands at the crowded nodes near the root.

Joins of stored tables ask for a merge. Spark would judge the tables by their compressed files, which are
thirty times smaller than the words in memory, and broadcast them through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import stored
from reviewlens.llm.textbytes import mix

#: Stands behind the last letter of every word.
END = " "

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every beginning of a word, and of the reversed word, from just before its middle on.

    ``node`` identifies the ``at`` first letters, ``next`` is the letter behind them, and ``start`` marks
    the half at which the word's own search begins. ``at`` is negative in reversed words.
    """
    for batch in batches:
        words = batch.column("word").to_pylist()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(sizes + 1) - sizes - 1
        owner = np.repeat(np.arange(len(words)), sizes + 1)
        at = np.arange(len(owner)) - begin[owner]
        powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, _BASE))[at]
        for backward in (False, True):
            text = END.join([*(word[::-1] for word in words), ""] if backward else [*words, ""])
            letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            values = mix(letters.astype(np.uint64) + np.uint64(1 + backward << 32)) * powers
            before = np.cumsum(values) - values
            start = (sizes - sizes // 2 if backward else sizes // 2)[owner]
            kept = np.flatnonzero(at >= start - 1)
            node = mix(before[kept] - before[begin][owner[kept]] + at[kept].astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(owner[kept])), pa.array((-at if backward else at)[kept].astype(np.int32)),
                 pa.array(node), pa.array(letters[kept].astype(np.int32)), pa.array((at == start)[kept])],
                ["key", "at", "node", "next", "start"])


def _marks(rest: Column) -> list[Column]:
    """One bit for the next two letters of ``rest`` and one for all of it.

    An edge has the bits of all words that go on behind it, so most searches that would end there are seen at once.
    """
    bit = lambda text: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(text), F.lit(64)))
    return [bit(F.substring(rest, 1, 2)).alias("ahead"), bit(rest).alias("tails")]


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges of both tries and the first state of every word, from ``words`` (word, n)."""
    words = words.withColumn("key", F.xxhash64("word"))
    prefixes = words.select("key", "word").mapInArrow(_prefixes, "key long, at int, node long, next int, start boolean")
    nodes = prefixes.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high"), F.max("start").alias("start")).where("start or low < high")
    points = prefixes.join(nodes.select("node").hint("shuffle_hash"), "node").groupBy("key").agg(F.collect_list(F.struct("at", "node", "start")).alias("points"))
    ahead = F.struct(F.lit(False).alias("backward"), F.concat("word", F.lit(END)).alias("letters"),
                     F.array_sort(F.filter("points", lambda p: p["at"] > 0)).alias("path"))
    back = F.struct(F.lit(True).alias("backward"), F.concat(F.reverse("word"), F.lit(END)).alias("letters"), F.array_sort(F.transform(
        F.filter("points", lambda p: p["at"] < 0), lambda p: F.struct((-p["at"]).alias("at"), p["node"].alias("node"), p["start"].alias("start")))).alias("path"))
    paths = stored(words.hint("merge").join(points, "key").select("word", "n", F.inline(F.array(ahead, back))), "paths")

    after = F.get("path", F.col("k") + 1)
    span = F.coalesce(after["at"], F.length("letters")) - F.col("point.at")
    tail = F.substring("letters", F.col("point.at") + 1 + span, F.length("letters"))
    edges = paths.select("*", F.posexplode("path").alias("k", "point")).select(
        F.col("point.node").alias("node"), F.substring("letters", F.col("point.at") + 1, span).alias("label"), after["node"].alias("child"),
        F.length("word").alias("size"), *_marks(tail), F.when(after.isNull(), F.struct("word", "n")).alias("found"))
    edges = edges.groupBy("node", "label", "child").agg(
        F.min("size").alias("shortest"), F.max("size").alias("longest"), F.max("found").alias("found"), *(F.bit_or(c).alias(c) for c in ("ahead", "tails")))
    starts = paths.select("word", "letters", F.explode(F.filter("path", lambda p: p["start"])).alias("point")) \
        .select("word", F.substring("letters", F.col("point.at") + 1, F.length("letters")).alias("rest"), F.col("point.node").alias("node"), F.lit(0).alias("edits"))
    return stored(edges, "edges"), starts


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Where the ``states`` can go along one edge; ``found`` is set at the end of another word.

    A move is how many letters of the word are used beyond the label's: -1 for a letter that the word
    lacks, 1 for one too many, 0 for another one. A null move uses the label as it is.
    """
    exact, any_move = F.array(F.lit(None).cast("int")), F.array(*(F.lit(k) for k in (None, -1, 0, 1)))
    size = F.length("word")
    steps = states.hint("merge").join(edges, "node").where((size >= F.col("shortest") - 1) & (size <= F.col("longest") + 1)) \
        .where((F.col("edits") == 0) | F.startswith("rest", "label")) \
        .select("*", F.explode(F.when(F.col("edits") == 0, any_move).otherwise(exact)).alias("move"))
    used = F.length("label") + F.coalesce("move", F.lit(0))
    steps = steps.withColumn("after", F.substring("rest", used + 1, F.length("rest")))
    ahead, tails = _marks(F.col("after"))
    fits = F.when(F.col("move").isNull(), F.startswith("rest", "label")) \
        .otherwise((F.length("rest") >= used) & (F.levenshtein(F.substring("rest", F.lit(1), used), "label", 1) == 1))
    moved = steps.where((F.col("ahead").bitwiseAND(ahead) != 0) & (F.col("tails").bitwiseAND(tails) != 0)).where(fits).select(
        "word", F.col("after").alias("rest"), F.col("child").alias("node"), (F.col("edits") + F.col("move").isNotNull().cast("int")).alias("edits"), "found")
    return moved.where(F.when(F.col("node").isNull(), (F.col("rest") == "") & (F.col("edits") == 1)).otherwise(F.col("rest") != ""))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near: struct of word and n) for all pairs of ``words`` (word, n) that differ by one letter.

    Words are distinct and have at least two letters; a pair is found from both sides.
    """
    edges, states = _trie(words)
    found = None
    while found is None or not states.isEmpty():
        moved = stored(_advance(states, edges), "frontier")
        ended, states = moved.where("node is null").select("word", F.col("found").alias("near")), moved.where("node is not null").drop("found")
        found = ended if found is None else found.union(ended)
    return found.distinct().where(F.levenshtein("word", "near.word", 1) == 1)


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of the words in ``docs`` (text) with enough letters and occurrences; A-Z count as a-z."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_letters},}}"), F.lit(0))
    plain = F.length("run") == F.octet_length("run")
    lower = F.when(plain, F.lower("run")).otherwise(F.translate("run", ascii_uppercase, ascii_lowercase))
    return docs.select(F.explode(runs).alias("run")).groupBy(lower.alias("word")) \
        .agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """The words of ``docs`` (text; other columns are ignored) with the form that each is a variant of.

    Two words are near if they differ by one inserted, deleted or replaced letter. A word's form is its most
    frequent near word (the smallest of equals), if that is at least ``factor`` (above 1) times as frequent. Returns
    word, form, root (the last form when forms are followed; the word itself without a form), n, n_near and
    form_n. Null and empty texts have no words; words of any length are compared whole.
    """
    words = stored(word_counts(docs, least_letters, least_count), "words")
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near.n")).alias("less"), F.col("near.word").alias("form"))).alias("best"))
    is_form = -F.col("best.less") >= factor * F.col("n")
    rows = stored(words.hint("merge").join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
                                                          F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    # Each form is at least `factor` times as frequent as its variant, which bounds the way to the root.
    most, longest = rows.agg(F.max("n")).first()[0] or 1, 1
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while factor ** longest <= most:
        roots = roots.hint("merge").join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        longest *= 2
    return rows.hint("merge").join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
