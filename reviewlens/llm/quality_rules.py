"""Quality rules as a ledger: measure every text once, keep one failure bit per rule, decide later.

``ledger`` evaluates all rules in one pass and returns the measurements with a bitmask of the failed
rules. A policy is a version with a mask of the rules that it enforces, so trying another policy or
counting what a rule costs reads the masks only, never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import read_documents

SPACE = " \t\n\x0b\f\r"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A text fails the rule if the SQL condition over its measurements holds."""
    name: str
    fails: str


#: The position of a rule is its bit; new rules go to the end.
RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("shouting", "n_capitals > 0.5 * (word_chars - n_symbols) and n_words >= 10"),
    Rule("exclamations", "5 * n_exclamations > n_words"),
    Rule("repeated_lines", "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines"),
    Rule("long_words", "word_chars > 25 * n_words"),
)


def mask(*names: str) -> int:
    known = [r.name for r in RULES]
    return sum(1 << known.index(n) for n in names)


#: Policies by version: the rules that they enforce.
POLICIES = {
    1: mask("too_few_words", "repeated_passages"),
    2: mask(*(r.name for r in RULES)),
}


def _bound(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is evaluated once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words that lie in windows whose hash occurs at least twice in ``windows``."""
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    repeated = lambda s: F.filter(s, lambda e, k: same(e, F.get(s, k - 1)) | same(e, F.get(s, k + 1)))
    gaps = lambda p: F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = _bound(ordered, lambda s: F.sort_array(F.transform(repeated(s), lambda e: e["i"])))
    return F.aggregate(_bound(places, gaps), F.lit(0), lambda a, b: a + b)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of every text of ``docs`` (doc_id, text); a null text counts as empty.

    Words are runs of characters other than ASCII white space. n_dup_lines counts the lines with a word
    that equal an earlier line; n_repeat_words the words in five-word windows that occur at least twice.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    hashes = F.transform(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    first = docs.select("doc_id", text.alias("text")).select(
        "doc_id", hashes.alias("hashes"), lines.alias("lines"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"), count(r"\p{Lu}").alias("n_capitals"), count("!").alias("n_exclamations"))
    window = F.transform("hashes", lambda h, i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW))))
    second = first.select(
        "*", F.size("hashes").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        F.when(F.size("hashes") >= WINDOW, F.slice(window, F.lit(1), F.size("hashes") - (WINDOW - 1)))
        .otherwise(F.array().cast("array<long>")).alias("windows"))
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows"))).otherwise(0)
    return second.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_exclamations", "n_lines",
        (F.col("n_lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), repeats.cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame, rules: tuple = RULES) -> DataFrame:
    """The measurements of every text and ``failed``, the bitmask of the rules that it fails."""
    bits = sum((F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(rules)), F.lit(0))
    return measure(docs).withColumn("failed", bits.cast("long"))


def decide(entries: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """``entries`` of a ledger with ``kept``: no rule of the policy fails."""
    return entries.withColumn("kept", F.col("failed").bitwiseAND(F.lit(POLICIES[version])) == 0)


def ablation(entries: DataFrame, version: int = max(POLICIES), rules: tuple = RULES) -> DataFrame:
    """Per enforced rule: texts that fail it, and texts that the policy would keep without it."""
    enforced = F.col("failed").bitwiseAND(F.lit(POLICIES[version]))
    counts = entries.groupBy(enforced.alias("bits")).agg(F.count("*").alias("n"))
    rule = F.explode(F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << b).cast("long").alias("bit"))
                               for b, r in enumerate(rules) if POLICIES[version] >> b & 1)))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (counts.select("*", rule.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, the verdict of the base rules and of the current policy for every document."""
    base = F.col("failed").bitwiseAND(F.lit(POLICIES[1])) != 0
    return decide(ledger(read_documents(spark, tables_dir))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failed")
