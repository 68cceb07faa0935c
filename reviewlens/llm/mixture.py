"""Mix the sources of a corpus to target weights by hash thresholds, without sorting documents.

Every document has a fixed random place between 0 and 2^32. A source that has to give a fraction of
its words gives the documents below a threshold. The threshold comes from histograms: words by source
and coarse bucket of the place, then, for the one bucket that the budget ends in, words by fine
bucket. Larger budgets have larger thresholds, so a smaller mix is always part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import free_name, read_documents, row_key, stored

WEIGHTS = (5, 2, 1)
BITS = 16


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target) for a table with the size of every source.

    The sources share ``share`` times all words by weight; ``weights`` repeat over the sources in code
    point order, null last. No target exceeds ``most`` times its source; the excess is shared by the
    rest. In order of how soon they fill, the full sources come first, and one division gives the level
    of the rest. The table has one row per source, so one task orders it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    full = F.lit(float(most)) * F.col("source_size")
    order = Window.orderBy("fills", F.col("source").asc_nulls_last())
    levels = (sizes.withColumn("weight", weight).withColumn("full", full).withColumn("fills", F.col("full") / F.col("weight"))
              .withColumn("before", F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("rest", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("budget", F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy()))
              .withColumn("level", (F.col("budget") - F.col("before")) / F.col("rest")))
    reached = F.min(F.when(F.col("level") <= F.col("fills"), F.struct("fills", "level"))).over(Window.partitionBy())["level"]
    return levels.select("source", "source_size", F.coalesce(F.least("full", F.col("weight") * reached), F.col("full")).alias("target"))


def _boundary(words: DataFrame, budgets: DataFrame, bucket: str) -> DataFrame:
    """Per source of ``budgets`` (source, rest): the bucket in which its budget ends, and the words before and in it."""
    sums = words.groupBy("source", bucket).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy(bucket))
    sums = sums.withColumn("upto", upto).withColumnRenamed("source", "of")
    met = F.min(F.when(F.col("upto") >= F.col("rest"), F.struct(bucket, "upto", "words")))
    return (budgets.join(sums, F.col("source").eqNullSafe(F.col("of"))).groupBy("source", "rest").agg(met.alias("met"))
            .select("source", "rest", F.col(f"met.{bucket}").alias(bucket),
                    (F.col("met.upto") - F.col("met.words")).alias("before"), F.col("met.words").alias("within")))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text, source) goes into the mix.

    Returns doc_id, row_key, source, size (words), source_size, target and copies, one row per input
    row. A source gives all documents ``floor(target / source_size)`` times and those below its
    threshold once more, which meets the target up to about half a document. Null and blank texts have
    size 0 and follow their source; a null source is a source of its own. Equal rows share one fate.
    """
    key = row_key("doc_id", "text")
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               key.alias("row_key"), word_count(F.col("text")).alias("size"))
                   .withColumn("place", F.shiftrightunsigned(F.xxhash64(F.lit(17), "row_key"), 64 - 2 * BITS)), "sizes")
    coarse, fine = F.shiftright("place", BITS), F.col("place") % (1 << BITS)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("times", times.cast("int"))
                     .withColumn("rest", F.col("target") - F.col("times") * F.col("source_size")), "targets")

    places = sized.withColumn("coarse", coarse).withColumn("fine", fine)
    first = stored(_boundary(places, targets.where("rest > 0").select("source", "rest"), "coarse"), "boundaries")
    edge = first.select(F.col("source").alias("of"), F.col("coarse").alias("at"))
    inside = places.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("coarse") == F.col("at")), "left_semi")
    second = _boundary(inside, first.select("source", (F.col("rest") - F.col("before")).alias("rest")), "fine")
    nearer = (F.col("before") + F.col("within") - F.col("rest") <= F.col("rest") - F.col("before")).cast("long")
    second = second.select(F.col("source").alias("of"), (F.col("fine") + nearer).alias("fine"))
    ends = first.join(second, F.col("source").eqNullSafe(F.col("of"))) \
        .select("of", (F.col("coarse") * (1 << BITS) + F.col("fine")).alias("threshold"))
    plan = stored(targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select(F.col("source").alias("plan_source"), "source_size", "target", "times",
                          F.coalesce("threshold", F.lit(0)).alias("threshold")), "plan")
    copies = F.col("times") + (F.col("place") < F.col("threshold")).cast("int")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .select("doc_id", "row_key", "source", "size", "source_size", "target", copies.alias("copies")))


def mixed(docs: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: every row of ``docs``, with all its columns, as often as the mix takes it."""
    plan = mix_sources(docs, weights, share, most).where("copies > 0").groupBy("row_key").agg(F.min("copies").alias("copies"))
    key, copies, copy = (free_name(docs, n) for n in ("row_key", "copies", "copy"))
    plan = plan.select(F.col("row_key").alias(key), F.col("copies").alias(copies))
    return (docs.withColumn(key, row_key("doc_id", "text")).join(plan, key)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the standard mix takes of every document."""
    return mix_sources(read_documents(spark, tables_dir)) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
