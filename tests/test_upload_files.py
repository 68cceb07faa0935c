"""Damaged and sound CSV files. All files are made up for the tests."""

import json
import glob

import pytest

from reviewlens.plans.serving import read_upload_files
from reviewlens.sources.files import read_whole_files

FILES = {
    1: ('text,rating\n"two\nlines, ""quoted""",5\n\nshort\n', None, [["two\nlines, \"quoted\"", "5"], ["short"]]),
    2: ("", "no content", None),
    3: ("\n\n", "no content", None),
    4: ("text\na\nb,c\n", "line 2 has 2 cells", None),
    5: ('text\na\n"b\nc\n', "never closed", None),
    6: ("﻿rating,text,other\r\n4,é,x", None, [["4", "é", "x"]]),
    7: ('text\n""\n', None, [[""]]),
    8: ("text\n", None, []),
    9: ('text,"rating', "never closed", None),
    10: ('text\n"end of file"\nend of file\n', None, [["end of file"], ["end of file"]]),
    11: ("text\n" + "x" * 200_000 + "\n" + "y\n" * 12_000, None, [["x" * 200_000], *[["y"]] * 12_000]),
    12: (b"text\n\xff\xfe\n", "UTF-8", None),
}


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("uploads") / "read")
    rows = [(k, bytearray(c if isinstance(c, bytes) else c.encode())) for k, (c, _, _) in FILES.items()]
    checked = read_upload_files(spark.createDataFrame(rows, "upload_id long, content binary"), out)
    return {r["upload_id"]: r for r in checked.collect()}, spark.read.parquet(f"{out}/lines").collect(), out


def test_each_file_has_lines_or_an_error(outcome):
    checked, lines, out = outcome
    for k, (_, error, cells) in FILES.items():
        row = checked[k]
        assert row["readable"] == (error is None) and row["lines"] == (None if error else len(cells))
        assert row["error"] is None if error is None else row["error"].startswith("Could not read CSV: ") and error in row["error"]
        assert [r["cells"] for r in sorted(lines, key=lambda r: r["line_no"]) if r["upload_id"] == k] == (cells or [])
    written = [json.loads(line) for part in glob.glob(f"{out}/unreadable/*.json") for line in open(part, encoding="utf-8")]
    assert {r["upload_id"] for r in written} == {k for k, f in FILES.items() if f[1]}


def test_known_columns_by_name(outcome):
    by_file = {r["upload_id"]: r for r in outcome[1] if r["line_no"] == 1}
    assert (by_file[6]["text"], by_file[6]["rating"], by_file[6]["helpful_vote"]) == ("é", "4", None)
    assert by_file[7]["text"] == ""


def test_empty_files_are_listed(spark, tmp_path):
    (tmp_path / "a.csv").write_text("text\n")
    (tmp_path / "b.csv").write_text("")
    assert sorted(len(r["content"]) for r in read_whole_files(spark, str(tmp_path)).collect()) == [0, 5]


def test_empty_files_are_found_by_the_scan(spark, tmp_path):
    # Made-up names. Asking for the files one by one would take the longer the more there are.
    names = ["a b+c%20é.csv", "x=1/empty.csv", "x=2/full.csv"]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("text\n" if "full" in name else "")
    files = read_whole_files(spark, str(tmp_path))
    assert {(r["path"], bytes(r["content"])) for r in files.collect()} == {(f"file:{tmp_path}/{n}", b"text\n" if "full" in n else b"") for n in names}
    assert "LeftAnti" in files._jdf.queryExecution().optimizedPlan().toString()
