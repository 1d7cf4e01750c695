"""Packed sequences against the tokenizer library.  The odd texts are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm.packing import _Words, pack_documents, place_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, "  \t\n ", "It's DON'T we'll", "a b c", "é.x!?", "<|endoftext|> 12,5.", "ΣΑΣ. İI", "x" * 5000,
       "one two three " * 900, "\x01 a\x01b", "I'S...?!'s"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(VOCABULARY)
    found.encode_special_tokens = True
    return found


def test_every_document_is_packed_whole(spark, library):
    rows = [(i, text, "extra", 7) for i, text in enumerate(ODD)] + [(None, "no id", "extra", 7), (3, ODD[3], "extra", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, key int")
    found = pack_documents(docs, VOCABULARY, limit=512).collect()
    texts = defaultdict(list)
    for row in found:
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert len(ids) == row.length <= 512
        texts[row.doc_id].append((row.piece, row.start, ids))
    for i, text, *_ in rows:
        whole = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want = [(start // 512, start, whole[start:start + 512]) for start in range(0, len(whole), 512)]
        assert sorted(texts[i]) == sorted(want * (2 if i == 3 else 1))
    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512


def test_an_empty_table_stays_empty(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), VOCABULARY).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aB'st .,!?*)̸́\t9")), max_size=60))
def test_words_give_the_ids_of_the_whole_text(text):
    import pyarrow as pa

    words = _Words(VOCABULARY)
    ids, bounds = words.encode(pa.array([text, "next"]))
    assert ids[bounds[0]:bounds[1]].tolist() == words.library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 7, 3000])
def test_sequences_are_nearly_full(size):
    random = np.random.default_rng(size)
    lengths = np.clip(random.lognormal(5, 1, size).astype(int), 1, 1024)
    sequence, _ = place_pieces(lengths, 1024)
    assert np.bincount(sequence, weights=lengths).max() <= 1024
    least = -(-lengths.sum() // 1024)
    assert sequence.max() + 1 <= least * 1.01 + 1
