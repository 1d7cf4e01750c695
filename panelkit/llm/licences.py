"""Licence notices and licence expressions in documents."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of notices and the licence that each one names.
NOTICES = {
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "reserved",
}

#: Words before a licence expression, as in "SPDX-License-Identifier: MIT OR Apache-2.0".
TAGS = ("spdx license identifier", "license expression")

#: How far a family of licences restricts reuse, from 0 (no duties) to 1 (none allowed).
STRICTNESS = {
    "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0, "mit": 0.1, "isc": 0.1, "bsd": 0.1, "apache": 0.1,
    "cc-by": 0.2, "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "gpl": 0.8, "agpl": 0.9, "cc-by-sa": 0.7,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "reserved": 1.0,
}
#: Strictness of a licence of no known family, and the most that is left under an exception.
UNKNOWN, EXCEPTED = 0.6, 0.5

_EXPRESSION = re.compile(r"(?:SPDX-License-Identifier|License-Expression)[ \t]*:[ \t]*([^\r\n]+)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+|\S")
_BINDS = {"or": 1, "and": 2, "with": 3}
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def family(identifier: str) -> str:
    """The longest known family that an identifier such as ``GPL-3.0-only`` begins with."""
    name = identifier.lower()
    known = [f for f in STRICTNESS if name == f or name.startswith((f"{f}-", f"{f}+"))]
    return max(known, key=len, default=name)


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """The licence families in an expression and how far it restricts reuse.

    ``or`` leaves the choice, so the milder side counts; with ``and`` the stricter
    one does; ``with`` adds an exception, which ``EXCEPTED`` bounds.  ``with`` binds
    closer than ``and``, and that closer than ``or``.  Text after a complete
    expression is ignored.  Returns None if the text begins with none.
    """
    values: list[float] = []
    operators: list[str] = []
    names: list[str] = []

    def apply() -> None:
        right, left = values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right), "with": min(left, EXCEPTED)}[operators.pop()])

    operand = True  # whether a licence or a bracket must come next
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand and token == "(":
            operators.append(token)
        elif operand and token[0].isalnum() and word not in _BINDS:
            exception = bool(operators) and operators[-1] == "with"
            if not exception:
                names.append(family(word))
            values.append(0.0 if exception else STRICTNESS.get(family(word), UNKNOWN))
            operand = False
        elif not operand and word in _BINDS:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[word]:
                apply()
            operators.append(word)
            operand = True
        elif not operand and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    if operand or "(" in operators:
        return None
    while operators:
        apply()
    return sorted(set(names)), values[0]


def _scan(notices: Mapping[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = ahocorasick.Automaton()
        for phrase in [*notices, *TAGS]:
            phrases.add_word(f" {phrase} ", phrase)
        phrases.make_automaton()
        for batch in batches:
            counts, hits, expressions = [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                words = text.encode().translate(_WORDS).split()
                plain = f" {b' '.join(words).decode()} "
                found, word, seen, tagged = [], 0, 0, False
                places = sorted((end - len(phrase) - 1, phrase) for end, phrase in phrases.iter(plain))
                for start, phrase in places:
                    word, seen = word + plain.count(" ", seen, start), start
                    if phrase in notices:
                        found.append({"phrase": phrase, "label": notices[phrase], "word": word})
                    else:
                        tagged = True
                counts.append(len(words))
                hits.append(found)
                stated = [(x.strip(), evaluate(x)) for x in _EXPRESSION.findall(text)] if tagged else []
                expressions.append([{"text": x, "labels": y[0], "strictness": y[1]} for x, y in stated if y])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hits, _HITS),
                 pa.array(expressions, _STATED)], names=["doc_id", "n_words", "notices", "expressions"])
    return run


_HITS = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))
_STATED = pa.list_(pa.struct([("text", pa.string()), ("labels", pa.list_(pa.string())), ("strictness", pa.float64())]))
_SCHEMA = ("doc_id bigint, n_words bigint, notices array<struct<phrase:string,label:string,word:bigint>>, "
           "expressions array<struct<text:string,labels:array<string>,strictness:double>>")


def scan_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Every licence notice and licence expression in whole texts.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are runs
    of ASCII letters, taken in lower case, digits and characters beyond ASCII.  One
    pass of an Aho-Corasick automaton finds all places where the words of a notice
    stand one after another, overlapping ones included.

    Returns, for each row of ``docs``: ``doc_id``; ``n_words``; ``notices`` (phrase,
    label, and the index of its first word, from 0), in the order of the text;
    ``expressions`` (text, licence families and strictness of each valid expression
    after a tag); ``labels`` (all licences, sorted); and ``score``, the strictness
    of the strictest one, 0 without any.  A null text counts as empty.
    """
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_scan(notices), _SCHEMA)
    labels = F.array_sort(F.array_distinct(F.concat(
        F.col("notices.label"), F.flatten("expressions.labels"))))
    level = F.create_map(*[F.lit(x) for pair in STRICTNESS.items() for x in pair])
    strictest = F.array_max(F.concat(
        F.transform("notices.label", lambda x: F.coalesce(level[x], F.lit(UNKNOWN))), F.col("expressions.strictness")))
    return found.withColumns({"labels": labels, "score": F.coalesce(strictest, F.lit(0.0))})
