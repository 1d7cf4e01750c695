"""Toxicity scores on held-out texts, and their defined results for odd ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelkit.llm.toxicity import toxicity, train_toxicity

SCHEMA = "doc_id bigint, text string, score string"


def corpus() -> list[tuple[int, str, int]]:
    """Made-up texts; toxic ones hold some insults among ordinary words."""
    rng = random.Random(8)
    insults = ["grobnik", "flemwit", "snarzle", "pukbrain"]
    rows = []
    for i in range(3000):
        words = [f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(rng.choice([20, 100, 600]))]
        toxic = int(rng.random() < 0.15)
        for _ in range(toxic * rng.randrange(2, 5)):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 2500], "doc_id bigint, toxic int")
    model = train_toxicity(docs, labels)
    assert 0 < len(model.places) < 500
    scores = {r.doc_id: r.score for r in docs.withColumn("score", toxicity(F.col("text"), model)).collect()}
    wrong = [i for i, _, y in rows if i >= 2500 and (scores[i] >= 0.7) != bool(y)]
    assert len(wrong) <= 5


def test_inflected_insults(spark):
    """Made-up insults that share a beginning but never an ending; clean texts hold one now and then."""
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        words = [f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(rng.choice([100, 300, 600]))]
        toxic = int(rng.random() < 0.2)
        for _ in range(len(words) // 30 if toxic else int(rng.random() < 0.2)):
            words.insert(rng.randrange(len(words)), f"grobnik{rng.randrange(10 ** 6)}")
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 1000], "doc_id bigint, toxic int")
    model = train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in docs.withColumn("score", toxicity(F.col("text"), model)).collect()}
    wrong = [i for i, _, y in rows if i >= 1000 and (scores[i] >= 0.7) != bool(y)]
    assert len(wrong) <= 10


def test_odd_texts_and_labels(spark):
    texts = [(1, "bad"), (2, None), (3, ""), (4, "?!"), (None, "bad"), (5, "good " * 50000), (6, "bad"), (6, "bad")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (6, 1), (9, 1), (5, 7)],
                                   "doc_id bigint, toxic int")
    scored = docs.withColumn("score", toxicity(F.col("text"), train_toxicity(docs, labels, l1=0.01, rate=0.5))).collect()
    scores = [r.score for r in scored]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert scores[1] == scores[2] == scores[3] < scores[0] == scores[4] == scores[6]
    untrained = train_toxicity(docs, labels.limit(0))
    assert {r.s for r in docs.select(toxicity(F.col("text"), untrained).alias("s")).collect()} == {0.5}
    assert docs.limit(0).select(toxicity(F.col("text"), untrained)).collect() == []
