"""Every wording of every license signature must be found."""

import re

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import licenses


def wordings(pattern):
    """All texts that a pattern of optional parts, alternatives and letter sets stands for."""
    part = re.search(r"\(([^()]*)\)(\??)|\[([^]]+)\]|(.)\?", pattern)
    if not part:
        return [pattern]
    if part[1] is not None:
        options = part[1].split("|") + [""] * bool(part[2])
    elif part[3]:
        first, last = part[3][0], part[3][-1]
        options = [first, last]
    else:
        options = [part[4], ""]
    return [w for option in options for w in wordings(pattern[:part.start()] + option + pattern[part.end():])]


RULES = [(label, keyword, pattern[1:-len("(?= )")]) for label, keyword, pattern, *_ in licenses.rules()]


def test_gate_and_keyword_stand_in_every_wording():
    gate = re.compile(re.sub(r"\\x\{([0-9A-F]+)\}", r"\\U000\1", licenses._ANY))
    assert len(RULES) > 200 and min(len(keyword) for _, keyword, _ in RULES) >= 3
    lost = [(keyword, w) for _, keyword, pattern in RULES for w in wordings(pattern)
            if keyword not in w or not gate.search(w.upper().replace(" ", "\n * "))]
    assert not lost, lost[:20]


def test_every_signature_gives_its_label(spark):
    texts = [(k, f"Some words, then {w.replace(' ', ', ')}. And more") for k, (_, _, pattern) in enumerate(RULES)
             for w in (max(wordings(pattern), key=len), min(wordings(pattern), key=len))]
    _, places = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string").repartition(8))
    found = places.where((F.col("first_word") <= 3)).groupBy("row_id").agg(F.collect_set("label").alias("labels"))
    assert found.count() == len(texts)


@pytest.mark.parametrize("text,labels", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", {"mit"}),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", {"gpl-2-or-later"}),
    ("# SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("you may not use this file except in compliance with the License.", {"apache-2"}),
    ("under the terms of the GNU Lesser General Public\n# License as published by the Free Software Foundation; either\n# version 2.1 of the License", {"lgpl-2.1-or-later"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", {"cc-by-nc-sa"}),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"mpl-2"}),
    ("Released into the public domain.", {"public-domain"}),
    ("Photos: CC BY-SA 3.0", {"cc-by-sa"}),
    ("A permit is needed to park near the apache helicopter of the mit campus.", set()),
])
def test_usual_statements(spark, text, labels):
    _, places = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert {r["label"] for r in places.where("kept").collect()} == labels
