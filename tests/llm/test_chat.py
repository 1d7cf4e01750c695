"""Packed conversations read back, and what their prefix tree stores."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelkit.llm.chat import Template, pack_conversations, read_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string"


def conversations() -> list[tuple]:
    """Made-up chats; most share their first turns, and some are the same throughout."""
    rng = random.Random(6)
    rows = []
    for i in range(200):
        for turn in range(rng.randrange(1, 6)):
            text = "hello" if turn == 0 and i % 3 else rng.choice(["a </s>[INST] b", "é <|end|> \\", "<\\|text|>", "", None])
            rows.append((i, turn, ("user", "assistant")[turn % 2], text, "x"))
    rows += [(900, 0, "user", "long " * 30000, "x"), (901, 5, "assistant", "only", "x"), (901, 5, "assistant", "only", "x"),
             (902, None, None, None, "x"), (None, 1, "user", "none", "x"), (903, 0, "<|text|>", "odd role", "x")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("limit", [1 << 16, 100])
def test_conversations_read_back(spark, limit):
    rows = conversations()
    packs = pack_conversations(spark.createDataFrame(rows, SCHEMA), limit=limit)
    found = read_conversations(packs).collect()
    want = {}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda r: (str(r[0]), r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv_id, []).append((role or "", text or ""))
    assert len(found) == len(want)
    template = Template()
    for row in found:
        turns = want[row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == turns
        assert row.formatted == "".join(template.turn(*t)[0] for t in turns)
        assert row.loss == "".join(text for role, text in turns if role == "assistant")


def test_shared_turns_are_stored_once(spark):
    rows = [(i, t, "user", x, "") for i in range(50) for t, x in enumerate(["same start", "same next", f"own {i % 25}"])]
    pack, = pack_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1), limit=10**6).coalesce(1).collect()[:1] or [None]
    assert pack.text.count("same start") == pack.text.count("same next") == 1
    assert all(pack.text.count(f"own {i}<") <= 1 for i in range(25))
    for turn in pack.turns:
        assert sum(r.end - r.start for r in turn.sees) == turn.position
        assert all(r.end <= turn.start for r in turn.sees)
    assert read_conversations(pack_conversations(spark.createDataFrame([], SCHEMA))).collect() == []


@pytest.mark.parametrize("length", [40_000, 65_000, 100_000])
def test_long_shared_turns_are_not_repeated(spark, length):
    """Made-up chats that begin with the same long turn."""
    rows = [(i, t, "user", x, "") for i in range(20) for t, x in enumerate(["s" * length, f"{i:04}" * 250])]
    packs = pack_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).coalesce(1).collect()
    assert sum(len(pack.conversations) for pack in packs) == 20
    assert sum(len(pack.text) for pack in packs) < 2 * (length + 20 * 1000)


@given(st.text(alphabet="<|\\/s>[]INSTendé ", max_size=40))
def test_escapes_are_reversible(text):
    template = Template()
    assert template.unescape(template.escape(text)) == text
    assert not any(control in template.escape(text) for control in template.controls)
