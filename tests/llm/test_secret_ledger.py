"""Secret scan: rules, ledger and joined findings. All credentials are made up for the tests."""

import hashlib
import os
import re

from reviewlens.llm import secret_ledger
from reviewlens.llm.secret_ledger import RULES, Rule, find_secrets, scan_versions

ACCESS = "AKIA" + "ABCDEFGH23456789"
ASSIGNED = 'API_KEY = "abcdefghijkl"'


def test_places_of_each_rule():
    kinds = {r.version: r.kind for r in RULES}
    text = f"é {ASSIGNED} {ACCESS} AKIASHORT {'0a' * 8} token=short https://me:hunter22@example.org"
    got = [(kinds[f["rule"]], text[f["start"]:f["stop"]]) for f in find_secrets(text, RULES)]
    assert got == [("assign", ASSIGNED[:-1]), ("access", ACCESS), ("hex", "0a" * 8), ("url-login", "https://me:hunter22@")]


def test_a_short_match_hides_what_it_covers():
    # The first match ends after "secret" and is too short; no new one begins inside it.
    assert find_secrets('password=secret": "abcdefghijklmnop"', RULES[:1]) == []


def test_findings_reach_every_row_and_only_new_pairs_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    rows = [(1, "v1", ACCESS, 0), (2, "v1", "nothing", 0), (1, "v2", ACCESS, 0), (3, "v2", None, 0), (None, "v2", "", 0)]
    versions = spark.createDataFrame(rows, "path int, version string, text string, blob int")
    got = scan_versions(versions, ledger)
    assert got.columns == ["path", "version", "text", "blob", "secrets"]
    assert sorted(((r["path"] or 0, r["version"]), [tuple(s) for s in r["secrets"]]) for r in got.collect()) == [
        ((0, "v2"), []), ((1, "v1"), [(0, 20, "access")]), ((1, "v2"), [(0, 20, "access")]), ((2, "v1"), []), ((3, "v2"), [])]
    table = lambda: spark.read.parquet(ledger)
    assert table().count() == 3
    later = spark.createDataFrame([(4, "nothing"), (5, "a new text")], "path int, text string")
    assert scan_versions(later, ledger).count() == 2 and table().count() == 4
    # A changed rule is a new version: old texts are scanned for it alone.
    rules = [*RULES[:2], Rule("word", "nothing")]
    found = {r["path"]: [tuple(s) for s in r["secrets"]] for r in scan_versions(later, ledger, rules).collect()}
    assert found == {4: [(0, 7, "word")], 5: []}
    assert sorted(len(r["rules"]) for r in table().collect()) == [1, 1, *[len(RULES)] * 4]


def test_empty_table(spark, tmp_path):
    assert scan_versions(spark.createDataFrame([], "path int, text string"), str(tmp_path / "ledger")).count() == 0


def test_documents_against_plain_search(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    kinds = [("assign", r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
              r"[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    some = 0
    for r in secret_ledger.document_secrets(spark, odd).collect():
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(kinds)
                       for m in re.finditer(pattern, texts[r["doc_id"]]) if len(m[group]) >= least)
        listed = ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in spans)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == k for s in spans) for k in range(3)]
        some += len(spans)
    assert some
