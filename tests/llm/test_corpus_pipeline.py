"""Which documents the corpus pipeline keeps."""

from __future__ import annotations

import importlib
import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
drop_near_duplicates = importlib.import_module("corpus_pipeline").drop_near_duplicates


def test_only_similar_texts_are_dropped(spark):
    rows = [(7, "a b c d e f"), (7, "g h i j k l"), (7, "m n o p q r"), (3, "A b c d e f"), (None, "g h i j k l"),
            (None, "s t u v w x"), (8, None), (8, ""), (9, "m n o p q r"), (9, "m n o p q r")]
    docs = spark.createDataFrame([(t, i) for i, t in rows], "text string, doc_id bigint").repartition(3)
    found = drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(
        [(3, "A b c d e f"), (7, "g h i j k l"), (7, "m n o p q r"), (None, "s t u v w x"), (8, None), (8, "")], key=str)
