"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from panelkit.llm import byte_pairs
from panelkit.llm.byte_pairs import PATTERN, BytePairs, decode_ids, encode_text


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    with open(path, "rb") as f:
        pairs = BytePairs(f.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=pairs.ids, special_tokens={})
    return path, pairs, library


def texts() -> list[str]:
    rng = random.Random(4)
    words = ["the", "Straße", "don't", "  ", "\n\n", "12345678901", "日本語テキスト", "🤷🏽‍♀️", "<|endoftext|>", "naïveté",
             " ", "\r\n\t", "'ll", "supercalifragilistic", "\x00\x7f", "ﷺ", "é"]
    mixed = [" ".join(rng.choice(words) for _ in range(50)) for _ in range(20)]
    mixed += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x3000)])) for _ in range(300))
              for _ in range(20)]
    letters = ["".join(rng.choice("abet") for _ in range(n)) for n in (50, 500, 3000)]
    return [*mixed, *letters, "", "a", "a" * 4001, " " * 5000, "ab" * 3000, "=-" * 1000, "ééé" * 999]


def test_ids_equal_those_of_the_library(vocabulary):
    _, pairs, library = vocabulary
    for text, ids in zip(texts(), pairs.encode(texts())):
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode_ordinary(text)


def test_one_merge_a_round_and_few_kept_pieces(vocabulary, monkeypatch):
    path, _, library = vocabulary
    monkeypatch.setattr(byte_pairs, "KEPT_PIECES", 10)
    with open(path, "rb") as f:
        pairs = BytePairs(f.read())
    assert pairs.ordered
    pairs.ordered = False
    for text in (t[:500] for t in texts()):
        assert np.frombuffer(*pairs.encode([text]), dtype="<u4").tolist() == library.encode_ordinary(text)


def test_columns(spark, vocabulary):
    path, _, library = vocabulary
    rows = [(i, t, "x") for i, t in enumerate([*texts(), None])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    encoded = docs.withColumn("ids", encode_text(F.col("text"), path))
    found = encoded.withColumn("back", decode_ids(F.col("ids"), path)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.back == (row.text or "").encode()
    assert encoded.limit(0).collect() == []
