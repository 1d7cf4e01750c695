"""Source weights, Poisson counts and reruns of the mixing."""

from __future__ import annotations

import math
from collections import Counter

from panelkit.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, copy string, row int"


def table(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else "small", "old", i) for i in range(20000)]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_reach_their_weights_by_poisson_counts(spark):
    rows = mix_sources(table(spark), {"big": 1, "small": 1}, epochs=2).collect()
    sizes = Counter(r.source for r in rows)
    assert all(abs(n - 20000) < 5 * math.sqrt(20000) for n in sizes.values())
    copies = Counter(r.doc_id for r in rows)
    assert all({r.copy for r in rows if r.doc_id == i} == {*range(1, copies[i] + 1)} for i in (0, 10, 20))
    mean = 20000 / 18000
    counts = Counter(copies[i] for i in range(20000) if i % 10)
    for k in range(5):
        share = math.exp(-mean) * mean ** k / math.factorial(k)
        assert abs(counts[k] - 18000 * share) < 5 * math.sqrt(18000 * share)


def test_reruns_agree_and_seeds_differ(spark):
    rows = [sorted((r.doc_id, r.copy) for r in mix_sources(table(spark), seed=s).collect()) for s in (1, 1, 2)]
    assert rows[0] == rows[1] != rows[2]


def test_copies_are_shuffled(spark):
    ids = [r.doc_id for r in mix_sources(table(spark), power=1.0).collect()]
    steps = [abs(a - b) for a, b in zip(ids, ids[1:])]
    assert 6000 < sum(steps) / len(steps) < 7400  # a third of the range, as in a random order


def test_high_rates_unnamed_sources_and_nulls(spark):
    rows = [(1, "a", "rare"), (2, None, None), (None, "c", None)] + [(i, "x", "much") for i in range(3, 3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    only = mix_sources(docs, {"rare": 1.0}).collect()
    assert {r.source for r in only} == {"rare"} and abs(len(only) - 3000) < 5 * math.sqrt(3000)
    assert mix_sources(docs, {"none": 1.0}).collect() == []
    equal = Counter(r.source for r in mix_sources(docs, power=0.0).collect())
    assert all(abs(equal[s] - 1000) < 250 for s in ("rare", None, "much"))
    assert mix_sources(docs.limit(0)).collect() == []


def test_other_columns_keep_their_names_and_values(spark):
    rows = [(i, "text", "a", i + 1, i + 2, i + 3, i + 4) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, number int, copy int, row int, key int")
    found = mix_sources(docs, epochs=3.0)
    assert found.columns == ["doc_id", "text", "source", "number", "row", "key", "copy"]
    mixed = found.collect()
    assert mixed and all((r.number, r.row, r.key) == (r.doc_id + 1, r.doc_id + 3, r.doc_id + 4) for r in mixed)
    assert min(r["copy"] for r in mixed) == 1
