import re

from reviewlens.plans.corpus import cg_or_reviews, ingest_path_corpus
from reviewlens.sources.corpus import corpus_report, parse_corpus, read_corpus_folder
from reviewlens.sources.tables import read_table

PATTERN = re.compile(r"(positive|negative)_polarity/(deceptive|truthful)_from_[^/]+/fold(\d+)/([dt])_([a-z]+)_(\d+)\.txt$",
                     re.IGNORECASE)


def _python_parse(path):
    m = PATTERN.search(path)
    if not m or not re.fullmatch(r"[a-z]+", m.group(5)) or not m.group(0).endswith(m.group(0)[-4:]):
        return None
    pol, cls, fold, c, hotel, n = m.groups()
    if pol != pol.lower() or cls != cls.lower() or c not in "dt":
        return None
    return (1 if cls == "deceptive" else 0, pol, int(fold), hotel, int(n), (c == "d") == (cls == "deceptive"))


def test_corpus_matches_python_parse(spark, odd, sf001):
    for base in (sf001, odd):
        files = {r["path"]: r["content"] for r in read_table(spark, base, "corpus_files").collect()}
        got = {r["path"]: r for r in ingest_path_corpus(spark, base).collect()}
        want = {p: _python_parse(p) for p in files}
        assert set(got) == {p for p, v in want.items() if v}
        for p, r in got.items():
            assert (r["label"], r["polarity"], r["fold"], r["hotel"], r["file_no"], r["prefix_agrees"]) == want[p]
            assert r["text"] == files[p]


def test_folder_reader(spark, tmp_path):
    # Made-up corpus files in the documented layout, plus stray files.
    d = tmp_path / "corpus" / "negative_polarity" / "deceptive_from_panel" / "fold2"
    d.mkdir(parents=True)
    (d / "d_hilton_7.txt").write_bytes(b"Line one\r\nline two")
    (d / "t_hilton_8.TXT").write_text("")
    (d / "README_1.txt").write_text("about")
    files = read_corpus_folder(spark, str(tmp_path / "corpus"))
    rows = {r["path"].rsplit("/", 1)[1]: r for r in parse_corpus(files).collect()}
    assert set(rows) == {"d_hilton_7.txt", "t_hilton_8.TXT"}
    assert rows["d_hilton_7.txt"]["text"] == "Line one\r\nline two"
    assert rows["t_hilton_8.TXT"]["prefix_agrees"] is False and rows["t_hilton_8.TXT"]["label"] == 1
    issues = {r["path"].rsplit("/", 1)[1]: r["issue"] for r in corpus_report(files).collect()}
    assert issues == {"README_1.txt": "skipped", "t_hilton_8.TXT": "prefix_contradicts_folder"}


def test_cg_or_labels(spark, sf001):
    got = cg_or_reviews(spark, sf001).collect()
    for r in got:
        k = (r["raw_label"] or "").strip().lower()
        assert r["label"] == {"cg": 1, "or": 0}.get(k)
