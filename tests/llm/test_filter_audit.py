"""The filter report against applying every order of filters to every document.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from panelkit.llm.filter_audit import audit_filters


def failures(docs):
    found = []
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((j or -1) < (i or -1) and (other or "") == text for j, other, _ in docs)}
        found.append({letter for letter, fails in tests.items() if fails})
    return found


def test_report_equals_applying_every_order(spark):
    choose = random.Random(5)
    texts = [None, "", "A", "é" * 100 + " É"]
    for _ in range(60):
        words = [choose.choice(["word", "Word", "WORD", "w#", "ü"]) + str(choose.randrange(40)) * choose.randrange(2)
                 for _ in range(choose.choice([30, 60, 60]))]
        texts.append(choose.choice([" ", "\x0b", "\n \t"]).join(words).lower() if choose.random() < 0.6 else " ".join(words))
    docs = [(i, choose.choice(texts), choose.choice(["a", "b", None])) for i in range(150)]
    docs += [(200 + i, "the same text", "a") for i in range(40)]
    marks = [(i, choose.randrange(2), choose.randrange(2)) for i in range(0, 190, 2)] + [(0, 1, 0), (None, 1, 1)]
    found = audit_filters(spark.createDataFrame([(*row, 1) for row in docs], "doc_id bigint, text string, source string, good int"),
                          spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int"))

    fails = failures(docs)
    good = {i for i, quality, _ in marks if quality} - {None}
    toxic = {i for i, _, bad in marks if bad} - {None}
    want, shares = {}, defaultdict(int)
    for order in map("".join, permutations("ABCDE")):
        for part in ("a", "b", ""):
            left = {row: failed for row, ((*_, source), failed) in enumerate(zip(docs, fails)) if (source or "") == part}
            there = dict(left)
            for step, letter in enumerate(order, 1):
                gone = {row for row, failed in there.items() if letter in failed}
                redundant = sum(letter in failed for row, failed in left.items() if row not in there)
                there = {row: failed for row, failed in there.items() if row not in gone}
                ids = {docs[row][0] for row in gone}
                want[part, order, step] = (len(there), len(gone), redundant, sum(failed == {letter} for failed in left.values()),
                                           len(ids & good), len(ids & toxic))
                shares[part, letter] += len(gone)
    rows = found.collect()
    assert len(rows) == len(want) == 1800
    assert {tuple(row[:3]): tuple(row[3:]) for row in rows} == {
        (part, order, step): (*counts, shares[part, order[step - 1]]) for (part, order, step), counts in want.items()}


def test_no_documents_give_an_empty_report(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
