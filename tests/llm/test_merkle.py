"""Merkle manifest against a tree that is hashed level by level in one process."""

from hashlib import sha256

import pytest

from reviewlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree int"
H = lambda text: sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def way_up(level, at):
    """Root over ``level`` and the siblings of node ``at``."""
    beside = []
    while len(level) > 1:
        first = at - at % 8
        beside += level[first:at] + level[at + 1:first + 8]
        level, at = [H("".join(level[k:k + 8])) for k in range(0, len(level), 8)], at // 8
    return level[0], beside


def expected(rows):
    first_null = lambda v: (v is not None, v or 0)
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    leaves = {lang: sorted((first_null(r[0]), leaf(r, r[4]), leaf(r, r[5])) for r in rows if r[2] == lang) for lang in langs}
    subroots = [way_up([x[1] for x in leaves[lang]], 0)[0] for lang in langs]
    out = []
    for k, lang in enumerate(langs):
        root, upper = way_up(subroots, k)
        for at, (key, own, got) in enumerate(leaves[lang]):
            out.append((key[1] if key[0] else None, own, subroots[k], root, H("".join(way_up([x[1] for x in leaves[lang]], at)[1] + upper)), own == got))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_levels", [1, 4])
def test_manifest(spark, block_levels):
    rows = [(k, "s", "en", k, f"Text {k}", f"Text {k}" if k % 3 else f"text {k}", 0) for k in range(1, 700)]
    rows += [(k, None, "fr", None, None, None, 0) for k in range(9)] + [(5, "s", None, 1, "é", "é", 0), (3, "s", "de", 0, "", "", 0)]
    rows += [(7, "s", "de", 0, "twice", "twice", 0)] * 2 + [(None, "s", "de", 0, "no id", "other", 0)]
    rows += [(k, "s", f"l{k}", 0, "alone", "alone", 0) for k in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.verified_manifest(docs, "received", block_levels).collect()
    assert sorted((tuple(r)[:5] + (r["verified"],) for r in got), key=repr) == expected(rows)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_empty_table(spark):
    assert merkle.verified_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
