"""Chat conversations formatted for training, with their shared beginnings stored once.

Conversations that begin with the same turns form a prefix tree.  Its turns are
written depth-first into packs of text, each turn once, however many conversations go
through it.  A turn's position and the ranges of its ancestors let a model see every
conversation as if it stood alone: a character attends to those ranges and to what
comes before it in its own turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize

#: Characters in a pack, unless one conversation alone is longer or a shared beginning takes over half of them.
PACK_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class Template:
    """The marks around a turn, and the control strings that no text may contain.

    Texts are escaped by a backslash after the first character of a control string;
    one that has backslashes there already gets one more, so nothing is lost.
    """

    start: str = "<|start|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    controls: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

    def _pattern(self, least: str) -> re.Pattern:
        return re.compile("|".join(rf"(?<={re.escape(c[0])})\\{least}(?={re.escape(c[1:])})" for c in self.controls))

    def escape(self, text: str) -> str:
        return self._pattern("*").sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._pattern("+").sub(lambda match: match[0][1:], text)

    def turn(self, role: str, text: str) -> tuple[str, int, int]:
        """A formatted turn, and where its text begins and ends."""
        head, body = f"{self.start}{self.escape(role)}{self.middle}", self.escape(text)
        return f"{head}{body}{self.end}", len(head), len(head) + len(body)

    def read(self, turn: str) -> tuple[str, str]:
        role, _, text = turn.removeprefix(self.start).removesuffix(self.end).partition(self.middle)
        return self.unescape(role), self.unescape(text)


_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_PACK = pa.schema([
    ("text", pa.string()),
    ("turns", pa.list_(pa.struct([
        ("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()), ("parent", pa.int64()),
        ("sees", _RANGES), ("loss_start", pa.int64()), ("loss_end", pa.int64())]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int64())]))),
])
_PACK_SQL = (
    "text string, turns array<struct<start:bigint,end:bigint,position:bigint,parent:bigint,"
    "sees:array<struct<start:bigint,end:bigint>>,loss_start:bigint,loss_end:bigint>>,"
    "conversations array<struct<conv_id:bigint,last_turn:bigint>>")


class _Pack:
    """A part of the prefix tree, written out as conversations come in depth-first order."""

    def __init__(self, template: Template, trained: str):
        self.template, self.trained = template, trained
        self.parts: list[str] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[bytes, int]] = []
        self.size = 0

    def shared(self, path: list[int]) -> tuple[int, int]:
        """How many turns of the last conversation ``path`` begins with, and their characters."""
        shared = 0
        while shared < min(len(path), len(self.path)) and path[shared] == self.path[shared][0]:
            shared += 1
        last = self.turns[self.path[shared - 1][1]] if shared else None
        return shared, last["position"] + last["end"] - last["start"] if last else 0

    def add(self, conv_id: int | None, path: list[int], turns: list[dict]) -> None:
        shared, _ = self.shared(path)
        del self.path[shared:]
        for key, turn in zip(path[shared:], turns[shared:]):
            text, start, end = self.template.turn(turn["role"] or "", turn["text"] or "")
            above = self.turns[self.path[-1][1]] if self.path else None
            sees = [dict(r) for r in above["sees"]] if above else []
            if above and sees and sees[-1]["end"] == above["start"]:
                sees[-1]["end"] = above["end"]
            elif above:
                sees.append({"start": above["start"], "end": above["end"]})
            loss = (start, end) if turn["role"] == self.trained else (0, 0)
            self.turns.append({
                "start": self.size, "end": self.size + len(text),
                "position": above["position"] + above["end"] - above["start"] if above else 0,
                "parent": self.path[-1][1] if above else None, "sees": sees,
                "loss_start": self.size + loss[0], "loss_end": self.size + loss[1]})
            self.path.append((key, len(self.turns) - 1))
            self.parts.append(text)
            self.size += len(text)
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"text": "".join(self.parts), "turns": self.turns, "conversations": self.conversations}], schema=_PACK)


def _write(template: Template, trained: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = _Pack(template, trained)
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("conv_id", "path", "turns"))):
                conv_id, path, turns = (value.as_py() for value in row)
                shared, again = pack.shared(path)
                new = sum(len(t["text"] or "") for t in turns[shared:])
                # a new pack repeats the shared beginning, so this one is filled until that is half of it at most
                full = pack.size + new > max(limit, 2 * again)
                if pack.conversations and (full or len(pack.conversations) >= limit):
                    yield pack.row()
                    pack = _Pack(template, trained)
                pack.add(conv_id, path, turns)
        if pack.conversations:
            yield pack.row()
    return run


def pack_conversations(rows: DataFrame, template: Template = Template(), trained: str = "assistant",
                       limit: int = PACK_CHARACTERS) -> DataFrame:
    """Packs of formatted conversations that share their common beginnings.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, then role and text, and rows that repeat
    one are turns as well.  Null roles and texts count as empty, and rows without a
    ``conv_id`` are one conversation.

    Returns ``text``; ``turns``, each with its range in the text, the position of its
    first character in the conversation, its parent, the ranges of its ancestors
    (``sees``) and the range of what the loss covers (the texts of the role
    ``trained``, else empty); and ``conversations`` with the last turn of each.

    Sorting by the hashes of their beginnings brings conversations into depth-first
    order.  A popular first turn is spread over many packs and stored once in each.
    A pack has up to ``limit`` characters, unless one conversation alone is longer or a
    shared beginning takes over half of them: then it has up to twice that beginning's.
    That and one more conversation must fit in memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    # each hash covers all turns up to its own
    path = F.aggregate("turns", F.array().cast("array<bigint>"), lambda done, t: F.concat(
        done, F.array(F.xxhash64(F.element_at(F.concat(F.array(F.lit(0).cast("bigint")), done), -1), t["role"], t["text"]))))
    whole = materialize(whole.withColumn("path", path), "chat")
    return (whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .mapInArrow(_write(template, trained, limit), _PACK_SQL))


def _read(template: Template):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, turns, conversations in zip(*(batch.column(c) for c in ("text", "turns", "conversations"))):
                text, turns = text.as_py(), turns.as_py()
                rows, held = [], 0
                for conversation in conversations.as_py():
                    last = turns[conversation["last_turn"]]
                    path, at = [], conversation["last_turn"]
                    while at is not None:
                        path.append(turns[at])
                        at = turns[at]["parent"]
                    path.reverse()
                    seen = "".join(text[r["start"]:r["end"]] for r in [*last["sees"], last])
                    read = [template.read(seen[t["position"]:t["position"] + t["end"] - t["start"]]) for t in path]
                    loss = [template.unescape(text[t["loss_start"]:t["loss_end"]]) for t in path]
                    rows.append({"conv_id": conversation["conv_id"], "formatted": seen, "loss": "".join(loss),
                                 "turns": [{"role": role, "text": said} for role, said in read]})
                    held += len(seen)
                    if held > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema=_CONVERSATION)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_CONVERSATION)
    return run


_CONVERSATION = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def read_conversations(packs: DataFrame, template: Template = Template()) -> DataFrame:
    """The conversations in packs, as a model sees them.

    Returns ``conv_id``; ``formatted``, all that the last turn can attend to and that
    turn; ``loss``, the text that the loss covers, unescaped; and ``turns`` with role and text.
    """
    return packs.mapInArrow(
        _read(template), "conv_id bigint, formatted string, loss string, turns array<struct<role:string,text:string>>")
