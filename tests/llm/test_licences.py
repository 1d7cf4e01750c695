"""Licence notices against a plain search over word lists, and licence expressions."""

from __future__ import annotations

import re

import pytest

from panelkit.llm.licences import NOTICES, evaluate, scan_licences

# Texts and notices are made up for the test.
TEXTS = [
    "Licensed under CC BY-NC 4.0. CC-BY cc by", "GNU General Public License, version 3", None, "", "cc bytes",
    "All rights reserved. ALL  RIGHTS\nRESERVED all rights reserved", "cc écc by", "émit license MIT License.",
    "x " * 30000 + "General\tPublic,License", "CC BY CC BY",
    "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\nrest", "SPDX-License-Identifier: OR MIT",
]


def places(text: str | None, phrase: str) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    part = phrase.split()
    return [i for i in range(len(words)) if words[i:i + len(part)] == part]


def test_notices_are_found_at_their_words(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, labels string")
    rows = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        found = sorted((x.phrase, x.word) for x in rows[i].notices)
        assert found == sorted((p, w) for p in NOTICES for w in places(text, p))
    assert rows[0].labels == ["cc-by", "cc-by-nc"] and rows[0].score == 0.9
    assert rows[2].n_words == 0 and rows[2].labels == [] and rows[2].score == 0.0
    assert rows[10].labels == ["apache", "gpl", "mit"] and rows[10].score == 0.1
    assert rows[11].expressions == []
    assert scan_licences(docs.limit(0)).collect() == []


@pytest.mark.parametrize("text, want", [
    ("MIT", (["mit"], 0.1)),
    ("GPL-3.0-or-later OR MIT", (["gpl", "mit"], 0.1)),
    ("GPL-3.0-or-later AND MIT", (["gpl", "mit"], 0.8)),
    ("mit or gpl-2.0 and mpl-2.0", (["gpl", "mit", "mpl"], 0.1)),
    ("(mit or gpl-2.0) and mpl-2.0", (["gpl", "mit", "mpl"], 0.5)),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", (["gpl", "mit"], 0.5)),
    ("CC-BY-SA-4.0 */", (["cc-by-sa"], 0.7)),
    ("Strange-1.0", (["strange-1.0"], 0.6)),
    ("((MIT))", (["mit"], 0.1)),
    ("(MIT", None), ("MIT AND", None), ("", None), (")", None), ("and MIT", None),
])
def test_expressions(text, want):
    assert evaluate(text) == want
