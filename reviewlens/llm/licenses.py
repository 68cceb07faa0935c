"""Find license statements in texts with ordered signature rules.

A rule is a pattern over the lower-case words of a text, a keyword that must occur before the pattern
is tried, a priority and a confidence. All places of all rules become word intervals; an interval that
lies within another one is suppressed, and of equal intervals the rule with the better priority stays.
So "apache license version 2" is not also reported as a bare mention of Apache.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import license_rules
from reviewlens.llm.tables import read_documents, stored

#: Phrases that always count, with their labels.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

#: Signatures with their confidence; earlier tables have priority.
SIGNATURES = ((license_rules.TEXTS, 1.0), (license_rules.NOTICES, 0.9), (license_rules.NAMES, 0.6))

_WORD = r"0-9a-z\x{80}-\x{10FFFF}"
#: Texts that this does not match hold no rule's words.
_ANY = "(?i)" + "|".join(license_rules.GATE).replace(" ", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def rules() -> list[tuple]:
    """(label, keyword, pattern, priority, confidence, base) of every rule, best priority first."""
    found = [(label, phrase, phrase, 1.0, True) for phrase, label in PHRASES]
    found += [(*rule, sure, False) for table, sure in SIGNATURES for rule in license_rules.parsed(table)]
    return [(label, keyword, f" {pattern}(?= )", at, sure, base) for at, (label, keyword, pattern, sure, base) in enumerate(found)]


def _words(text: Column) -> Column:
    """Words of a piece in which a space stands before every word."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts of ``docs`` (doc_id, text) and the license statements in them.

    Returns (texts, places). texts: row_id, doc_id and n_words, one row per input row. places: row_id,
    label, first_word, end_word, confidence, base (a place of a fixed phrase) and kept (not within
    another place; fixed phrases always are). Words are runs of ASCII letters, digits and all non-ASCII
    characters; A-Z count as a-z. Null texts count as empty and have no places.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.regexp_extract_all(F.translate("text", upper, lower), F.lit(f"[{_WORD}]+"), F.lit(0))
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        F.regexp_count("text", F.lit(f"[A-Z{_WORD}]+")).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(_ANY), F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))).alias("words")), "licensed")

    every = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"),
                               F.lit(at).alias("priority"), F.lit(sure).alias("confidence"), F.lit(base).alias("base"))
                      for label, keyword, pattern, at, sure, base in rules()))
    tried = texts.where("words is not null").select("row_id", "words", F.explode(F.filter(
        every, lambda r: F.contains(F.col("words"), r["keyword"]))).alias("rule"))
    found = F.regexp_extract_all("words", F.col("rule.pattern"), F.lit(0))
    hits = tried.select("row_id", "words", "rule", found.alias("found")).where(F.size("found") > 0) \
        .select("row_id", "rule", F.posexplode(F.arrays_zip("found", F.split("words", F.col("rule.pattern")).alias("before"))).alias("at", "hit")) \
        .where("hit.found is not null") \
        .select("row_id", "rule.*", "at", _words(F.col("hit.before")).alias("before"), _words(F.col("hit.found")).alias("length"))
    upto = Window.partitionBy("row_id", "priority").orderBy("at")
    places = hits.withColumn("end_word", F.sum(F.col("before") + F.col("length")).over(upto)) \
        .withColumn("first_word", F.col("end_word") - F.col("length"))
    outer = Window.partitionBy("row_id").orderBy("first_word", F.desc("end_word"), "priority") \
        .rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end_word").over(outer) >= F.col("end_word"), F.lit(False))
    return texts.select("row_id", "doc_id", "n_words"), places.select(
        "row_id", "label", "first_word", "end_word", "confidence", "base", (F.col("base") | ~covered).alias("kept"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the places of the fixed phrases and a confidence."""
    texts, places = scan_licenses(read_documents(spark, tables_dir))
    base = lambda value: F.when(F.col("base"), value)
    names = lambda value: F.array_join(F.sort_array(F.collect_set(value)), ",")
    summary = places.groupBy("row_id").agg(
        F.count(base(1)).alias("n_base"), F.min(base(F.col("first_word"))).alias("first_word"),
        F.max(base(F.col("first_word"))).alias("last_word"), names(base(F.col("label"))).alias("base_labels"),
        names(F.when(F.col("kept"), F.col("label"))).alias("labels"), F.max(F.when(F.col("kept"), F.col("confidence"))).alias("score"))
    return texts.join(summary, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
