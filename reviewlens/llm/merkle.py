"""Merkle manifest of a corpus: one root over all rows, and a proof for each.

1. Rows are ordered by language and id; each gets its position within its language.
2. Every aligned block of ``FANOUT ** block_levels`` rows is hashed up to the block's own root.
3. Butterfly exchange: in every round the blocks of a run of ``FANOUT`` subtrees swap the roots they
   hold, and each hashes the common parent for itself. After the last round every block knows its way up
   to the language's root, with all siblings, and nothing has to be sent down again.
4. The roots of the languages are joined by the same exchange to one root.

Digests are lower-case hexadecimal SHA-256; a parent is the digest of its children's digests as text.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import stored

FANOUT = 8

_PROVEN = "doc_id long, leaf string, subroot string, root string, siblings_sha256 string, folded_root string, verified boolean"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: every value as its UTF-8 length, a colon and itself; a null as a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def _positions(nodes: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their position in their tree (from 0) and the tree's size; no task sorts a whole tree."""
    ranged = nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("place", F.monotonically_increasing_id())
    ranged = stored(ranged, "ordered").withColumn("part", F.shiftright("place", 33))
    parts = ranged.groupBy(tree, "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    # One row per range and tree, so this window is small however long a tree is.
    starts = parts.selectExpr(tree, "part", "first", f"sum(rows) over (partition by {tree} order by part) - rows as before", f"sum(rows) over (partition by {tree}) as size")
    return ranged.join(starts, [tree, "part"]).withColumn("at", F.col("before") + F.col("place") - F.col("first")).drop("part", "place", "first", "before")


def _exchange(nodes: DataFrame, rounds: int) -> DataFrame:
    """(tree, node, top, path) of ``nodes`` (tree, node, top, size): the tree's root, and per round the run that was hashed.

    ``node`` counts the nodes of a tree from 0 to ``size`` - 1. ``path`` has, for every round in which its
    tree still had several roots, the digests of the run and which of them covers the node.
    """
    state = nodes.select("tree", "node", "size", "top", F.array().cast("array<struct<own: int, run: array<string>>>").alias("path"))
    for done in range(rounds):
        width = FANOUT ** done
        growing, subtree = F.col("size") > width, F.floor(F.col("node") / width)
        # The members of a subtree share the places of the run; the last subtree may have fewer members than places.
        members = F.least(F.lit(width), F.col("size") - subtree * width)
        places = F.when(growing, F.sequence(F.col("node") - subtree * width, F.lit(width - 1), members)).otherwise(F.array(F.col("node")))
        steps = F.when(growing, F.sequence(F.lit(0), F.lit(FANOUT - 1))).otherwise(F.array(F.lit(0)))
        sent = state.select("*", subtree.alias("from"), F.explode(places).alias("place")).select("*", F.explode(steps).alias("step")) \
            .withColumn("to", F.floor(F.col("from") / FANOUT) * FANOUT * width + F.col("step") * width + F.col("place")).where("to < size") \
            .select("tree", "size", "to", "from", "top", F.when(F.col("to") == F.col("node"), F.struct("from", "path")).alias("mine"))
        met = sent.groupBy("tree", "to").agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("from", "top"))).alias("run"), F.max("mine").alias("mine"))
        run = F.col("run.top")
        step = F.struct((F.col("mine.from") % FANOUT).cast("int").alias("own"), run.alias("run"))
        state = met.select("tree", F.col("to").alias("node"), "size",
                           F.when(growing, F.sha2(F.array_join(run, "").cast("binary"), 256)).otherwise(run[0]).alias("top"),
                           F.when(growing, F.concat("mine.path", F.array(step))).otherwise(F.col("mine.path")).alias("path"))
    return state.select("tree", "node", "top", "path")


def _rounds(nodes: int) -> int:
    """Times that ``nodes`` nodes must be joined until one is left."""
    rounds = 0
    while FANOUT ** rounds < nodes:
        rounds += 1
    return rounds


def _hash(run: Sequence[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def _levels(block: pa.Table, most: int) -> list[list[str]]:
    """The digests of a block of a tree, level by level up to the block's root; at most ``most`` levels."""
    levels = [block["leaf"].to_pylist()]
    for _ in range(min(most, _rounds(block["size"][0].as_py()))):
        below = levels[-1]
        levels.append([_hash(below[k:k + FANOUT]) for k in range(0, len(below), FANOUT)])
    return levels


def _block_root(block: pa.Table, block_levels: int) -> pa.Table:
    block = block.sort_by("at")
    return pa.table({"tree": block["tree"][:1], "node": block["block"][:1], "leaves": block["size"][:1], "top": _levels(block, block_levels)[-1]})


def _prove(block: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    """Siblings and folded root of every leaf of a block; ``above`` has the block's way up to the root."""
    block = block.sort_by("at")
    levels = _levels(block, block_levels)
    upper, subroot, root = above["path"][0].as_py(), above["subroot"][0].as_py(), above["root"][0].as_py()
    siblings, folded = [], []
    for at, digest in enumerate(block["received"].to_pylist()):
        beside = []
        for level in levels[:-1]:
            first = at - at % FANOUT
            left, right = level[first:at], level[at + 1:first + FANOUT]
            digest = _hash([*left, digest, *right])
            beside += left + right
            at //= FANOUT
        for step in upper:
            left, right = step["run"][:step["own"]], step["run"][step["own"] + 1:]
            digest = _hash([*left, digest, *right])
            beside += left + right
        siblings.append(_hash(beside))
        folded.append(digest)
    count = block.num_rows
    return pa.table([block["doc_id"], block["leaf"], pa.array([subroot] * count), pa.array([root] * count), pa.array(siblings),
                     pa.array(folded), pa.array([x == root for x in folded])],
                    ["doc_id", "leaf", "subroot", "root", "siblings_sha256", "folded_root", "verified"])


def verified_manifest(docs: DataFrame, received: str = "text", block_levels: int = 4) -> DataFrame:
    """The manifest of ``docs`` (doc_id, source, lang, n_chars, text), and whether received texts agree with it.

    ``received`` names the column that holds each text as it arrived. Returns one row per input row: doc_id,
    leaf, subroot (of its language), root, siblings_sha256 (digest of all siblings on the way up), folded_root
    (computed from the received row and the siblings) and verified (folded_root = root).

    Nulls are values of their own and come first. Rows with equal ids are ordered by their digests, so the
    root does not depend on how the table is stored. An empty table has an empty manifest.
    """
    digest = lambda text: leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), F.col(text))
    # A language's key is never null and keeps the order of the languages.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), digest("text").alias("leaf"), digest(received).alias("received"))
    leaves = stored(_positions(leaves, "tree", ["doc_id", "leaf"]).withColumn("block", F.floor(F.col("at") / FANOUT ** block_levels)), "leaves")

    blocks = stored(leaves.groupBy("tree", "block").applyInArrow(
        lambda block: _block_root(block, block_levels), "tree string, node long, leaves long, top string"), "blocks")
    blocks = blocks.withColumn("size", F.ceil(F.col("leaves") / FANOUT ** block_levels))
    most, trees = blocks.agg(F.max("size"), F.count_distinct("tree")).first()
    blocks = stored(_exchange(blocks, _rounds(most or 0)), "paths")

    subroots = _positions(blocks.where("node = 0").select(F.lit(0).alias("corpus"), "tree", "top"), "corpus", ["tree"])
    joined = _exchange(subroots.select(F.col("corpus").alias("tree"), F.col("at").alias("node"), "size", "top"), _rounds(trees))
    upper = subroots.join(joined.select(F.col("node").alias("at"), F.col("top").alias("root"), F.col("path").alias("upper")), "at") \
        .select("tree", F.col("top").alias("subroot"), "root", "upper")
    above = blocks.join(upper, "tree").select("tree", F.col("node").alias("block"), "subroot", "root", F.concat("path", "upper").alias("path"))
    return leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda block, way: _prove(block, way, block_levels), _PROVEN)
