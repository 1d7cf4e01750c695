"""Duplicate groups against a brute-force comparison of every pair."""

from __future__ import annotations

import math
import random
import re
from fractions import Fraction

import pytest

from panelkit.llm import near_duplicates
from panelkit.llm.components import connected_components
from panelkit.llm import near_duplicates
from panelkit.llm.near_duplicates import near_duplicate_groups


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(rows: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingle_set(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if a and b and i < j and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(rng: random.Random, count: int, length: int, edits: int) -> list[str]:
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    copies = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(edits + 1)):
            words[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
        copies.append(" ".join(words))
    return copies


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    shared = " ".join(f"s{i}" for i in range(60))  # a passage that many documents quote
    texts = [*near_copies(rng, 40, 150, 8), *near_copies(rng, 30, 30, 3), *near_copies(rng, 12, 500, 30)]
    texts += [shared + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(20)) for _ in range(30)]
    texts += ["Same Text here", "same text HERE", "one", "ONE", "two words", "two  words", None, "", " \t\n", "É a b",
              "é a b", "a b c d", "z " * 5000]
    rng.shuffle(texts)
    return [(7 * i - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size, percent, block", [(3, 85, 512), (5, 80, 512), (3, 85, 8)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows],
                                 "doc_id bigint, text string, hashes int, component int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, size, percent).collect()}
    assert found == brute_force(rows, size, percent)


def test_repeated_and_null_ids_and_empty_tables(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (9, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(near_duplicate_groups(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [
        (5, 5, True), (5, 5, True), (9, 5, False), (None, None, False), (None, None, False)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_pairs_of_the_asked_similarity_are_hardly_missed(percent):
    size, share = near_duplicates.SKETCH, Fraction(percent, 100)
    # the fewest shared hashes with which two sketches still meet in their rarest ones
    least = size + 1 - near_duplicates._rarest(10**6, percent)
    missed = sum(math.comb(size, k) * share**k * (1 - share)**(size - k) for k in range(least))
    assert missed <= Fraction(1, 300_000)


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 260)] + [(3, 7), (3, 3), (None, 4)]
    found = connected_components(spark.createDataFrame(chain + hub, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == (
        {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, 7, *range(200, 260)]})


def test_stock_phrases_do_not_chain_unrelated_texts_into_groups(spark):
    # made-up short texts: own words and a few phrases that 20 others use as well
    choose = random.Random(12)
    phrases = [" ".join(f"p{i}w{k}" for k in range(8)) for i in range(300)]
    rows = [(i, " ".join([*choose.sample(phrases, 3), *(f"own{i}x{k}" for k in range(6))])) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (5000, rows[0][1] + " more")], "doc_id bigint, text string")
    found = docs.mapInArrow(near_duplicates._signatures(5, near_duplicates.SKETCH),
                            "id bigint, n_shingles bigint, key_a bigint, key_b bigint, hashes array<bigint>")
    groups = near_duplicates._candidate_groups(found, 80).collect()
    assert {r.id for r in groups} == {0, 5000}
