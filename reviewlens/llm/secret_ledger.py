"""Secret scan over every version of every file, with a ledger of what has been scanned.

1. A text is addressed by the SHA-256 of its bytes, so a file that is copied, renamed or left unchanged
   between versions is one blob.
2. The ledger holds, for every blob, the versions of the rules it was scanned with and the places they
   found. A run scans only pairs of blob and rule version that are missing there, and adds them.
3. Findings are joined back to all rows that hold the blob. The ledger holds places, never secrets.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import free_name, read_documents
from reviewlens.session import job_dir


@dataclass(frozen=True)
class Rule:
    """Places of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``clues``: lower-case strings of which a text with a match holds at least one; none: every text may match.
    """
    kind: str
    pattern: str
    clues: tuple[str, ...] = ()
    group: int = 0
    least: int = 1
    version: str = field(init=False)

    def __post_init__(self) -> None:
        text = f"{self.pattern} {self.group} {self.least}"
        object.__setattr__(self, "version", f"{self.kind}-{zlib.crc32(text.encode()):08x}")


#: Assigned values, access keys and long hexadecimal strings come first; the others know one issuer's format each.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ("password", "passwd", "secret", "token", "apikey", "api_key"), group=1, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", ("akia",), least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private-key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", ("private key-----",)),
    Rule("url-login", r"[A-Za-z][A-Za-z0-9+.-]*://[^\s:/@]+:[^\s/@]{3,}@", ("://",)),
    Rule("signed-token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", ("eyj",)),
    Rule("code-host-token", r"gh[opsru]_[A-Za-z0-9]{36,}", ("gho_", "ghp_", "ghs_", "ghr_", "ghu_")),
    Rule("chat-token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    Rule("payment-key", r"[rs]k_live_[A-Za-z0-9]{24,}", ("k_live_",)),
    Rule("cloud-api-key", r"AIza[A-Za-z0-9_-]{35}", ("aiza",)),
)
BASE_KINDS = ("assign", "access", "hex")

_LEDGER = "blob string, rules array<string>, found array<struct<rule: string, start: long, stop: long>>"


def find_secrets(text: str, rules: Sequence[Rule]) -> list[dict]:
    """The places (rule version, start, stop) of all rules in ``text``, in code points.

    The matches of a rule do not overlap, the leftmost counts; those too short are dropped afterwards.
    """
    lower, found = text.lower(), []
    for rule in rules:
        if rule.clues and not any(clue in lower for clue in rule.clues):
            continue
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if len(match[rule.group]) >= rule.least:
                found.append({"rule": rule.version, "start": match.start(), "stop": match.end()})
    return found


def _scan(rules: Sequence[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            found = [find_secrets(text.as_py(), [r for r in rules if r.version in wanted.as_py()])
                     for text, wanted in zip(batch.column("text"), batch.column("rules"))]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("rules"), pa.array(found, kind)], ["blob", "rules", "found"])
    return run


def blob_address(text: Column) -> Column:
    """The SHA-256 of a text's bytes; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def update_ledger(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan what ``versions`` (text) holds and the table at ``ledger`` lacks, and add it there.

    The table is made if there is none. A run that fails adds nothing and can be repeated.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("ignore").parquet(ledger)
    # Copies go before the shuffle, so a text that most rows share costs one row per task.
    blobs = versions.select(blob_address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    scanned = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("scanned"))
    missing = F.array_except(F.array(*(F.lit(r.version) for r in rules)), F.coalesce("scanned", F.array().cast("array<string>")))
    unseen = blobs.join(scanned, "blob", "left").select("blob", "text", missing.alias("rules")).where(F.size("rules") > 0)
    unseen.mapInArrow(_scan(rules), _LEDGER).write.mode("append").parquet(ledger)


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, name: str = "secrets") -> DataFrame:
    """``versions`` (text and any other columns) with the secrets of every text in the array column ``name``.

    A secret has start and stop in code points (stop exclusive) and its kind; they are ordered by start,
    then by the order of ``rules``. Rows that share a text all get its secrets. Null and empty texts have
    none. ``ledger`` is a folder that all runs over a history share; see ``update_ledger``.
    """
    update_ledger(versions, ledger, rules)
    address, found = free_name(versions, "blob"), free_name(versions, "found_rules")
    order = F.array(*(F.lit(r.version) for r in rules))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    known = versions.sparkSession.read.schema(_LEDGER).parquet(ledger).where(F.size("found") > 0) \
        .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found")) \
        .select(F.col("blob").alias(address), F.col("found").alias(found))
    placed = F.array_sort(F.transform(F.filter(found, lambda f: F.array_contains(order, f["rule"])), lambda f: F.struct(
        f["start"].alias("start"), F.array_position(order, f["rule"]).cast("int").alias("place"), f["stop"].alias("stop"))))
    secrets = F.transform(placed, lambda f: F.struct(f["start"].alias("start"), f["stop"].alias("stop"), F.get(kinds, f["place"] - 1).alias("kind")))
    return versions.withColumn(address, blob_address(F.col("text"))).join(known, address, "left") \
        .select(*versions.columns, F.coalesce(secrets, F.array().cast("array<struct<start: long, stop: long, kind: string>>")).alias(name))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets every document holds, and where they stand."""
    found = scan_versions(read_documents(spark, tables_dir).select("doc_id", "text"), job_dir(spark, "secret-ledger") + "/blobs")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
