"""Fingerprints of equal, edited and unrelated texts, and the lexicon's counts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from panelkit.llm.fingerprints import build_lexicon, fingerprints, likeness


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(1)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(120)) for _ in range(300)]
    copy = texts[0].split()
    random.Random(2).shuffle(copy)
    near = texts[1].split()
    near[10] = "changed"
    return list(enumerate([*texts, " ".join(copy).upper(), " ".join(near), None, "", "?!", "unheard of", "z " * 20000]))


def test_lexicon_counts_documents(spark):
    rows = corpus()
    lexicon = build_lexicon(spark.createDataFrame(rows, "doc_id bigint, text string"), 0.01, 0.2)
    holders = Counter(w for _, t in rows for w in set(re.findall(r"\w+", (t or "").lower())))
    want = {w: n for w, n in holders.items() if 0.01 * len(rows) <= n <= 0.2 * len(rows)}
    words = spark.createDataFrame([(w,) for w in want], "word string").select("word", F.xxhash64("word").alias("term"))
    assert {r.word: r.holders for r in words.join(lexicon, "term").collect()} == want
    assert lexicon.count() == len(want) > 50


def test_fingerprints_tell_edits_from_other_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in corpus()], "doc_id bigint, text string, fingerprint string")
    found = fingerprints(docs, build_lexicon(docs, 0.01, 0.2))
    prints = {r.doc_id: r.fingerprint for r in found.collect()}
    assert len(prints) == docs.count()
    assert prints[0] == prints[300]  # the same terms in another order and case
    assert prints[302] == prints[303] != prints[304]

    def near(a: int, b: int) -> float:
        return spark.range(1).select(likeness(F.lit(prints[a]), F.lit(prints[b]))).first()[0]

    assert near(0, 300) == 1.0 and near(302, 303) == 1.0 and near(303, 304) == 0.0
    assert near(1, 301) > 0.6 > 0.2 > near(1, 2)


def test_large_edits_of_long_texts_leave_a_likeness(spark):
    words = [[f"w{i}x{k}" for k in range(9000)] for i in range(10)]
    lexicon = spark.createDataFrame([(w,) for text in words for w in text], "word string").select(
        F.xxhash64("word").alias("term"), F.lit(1).alias("holders"))
    rows = [(i, half, " ".join(text[half:half + 6000])) for i, text in enumerate(words) for half in (0, 3000)]
    found = fingerprints(spark.createDataFrame(rows, "doc_id bigint, half int, text string"), lexicon)
    pairs = found.groupBy("doc_id").pivot("half", [0, 3000]).agg(F.first("fingerprint"))
    near = [r[0] for r in pairs.select(likeness(F.col("`0`"), F.col("`3000`"))).collect()]
    assert sum(x > 0 for x in near) > 5


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert fingerprints(docs, build_lexicon(docs)).collect() == []
