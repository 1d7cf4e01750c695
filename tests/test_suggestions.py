"""Suggested names against comparing every spelling with every name.  All names are made up."""

from __future__ import annotations

import random

from panelkit.operators.suggestions import suggest_names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_full_comparison(spark):
    choose = random.Random(3)

    def edited(name: str) -> str:
        for _ in range(choose.randrange(4)):
            at = choose.randrange(len(name) + 1)
            name = name[:at] + choose.choice(["", "a", "é", "🏝", " "]) + name[at + choose.randrange(2):]
        return name

    canonical = ["".join(choose.choice("abcé ") for _ in range(choose.randrange(1, 14))).strip() or "a" for _ in range(120)]
    canonical = sorted({name.lower(): name.title() for name in canonical}.values())
    aliases = [(None, edited(choose.choice(canonical)) + " ", choose.choice(canonical)) for _ in range(60)] * 2
    names = [(choose.choice("pq"), edited(choose.choice(canonical))) for _ in range(300)] + [("p", ""), ("p", None), ("q", "\t")]
    found = suggest_names(
        spark.createDataFrame(names, "provider string, name string"),
        spark.createDataFrame([(name,) for name in canonical], "name string"),
        spark.createDataFrame(aliases, "provider string, raw_name string, canonical_name string")).collect()

    def key(name: str) -> str:
        return name.strip(" \t ").replace(" ", " ").lower()

    known = {(key(name), name) for name in canonical} | {(key(raw), country) for _, raw, country in aliases}
    want = {}
    for provider, name in {row for row in names if row[1] is not None}:
        for candidate, country in known:
            edits = distance(key(name), candidate)
            if edits <= 2 and edits < len(key(name)) / 3:
                place = provider, name, country
                want[place] = min(edits, want.get(place, 9))
    assert len(found) == len(want) > 200
    assert {(r.provider, r.name, r.country): r.distance for r in found} == want
