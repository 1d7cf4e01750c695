"""Credentials in documents, told apart from examples by who else holds them.

A pattern can't tell a live credential from one that tutorials copy.  Its spread can:
the hash of every candidate is counted over the whole corpus, by distinct
repositories and owners.  What many owners hold is an example, and what only one or
two hold looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize

#: A private key runs to the END line that matches its beginning, whatever stands between: header lines,
#: escaped line breaks, quotes.  Without that line it is header lines and what can be part of a key's body.
#: A run of 20 characters of base64 tells a key from code or prose that only names the two lines.
_RUN = rb"[A-Za-z0-9+/]{20}"
_INSIDE = rb"(?:[^-]|-(?!----))"
_BREAK = rb"(?:\s|\\+[nr])"
_HEADER = rb"[A-Za-z][A-Za-z0-9-]*+:[^\r\n\\]*+" + _BREAK + rb"++"
_BODY = rb"(?:[A-Za-z0-9+/=\s]|\\+[nr/])"
_PRIVATE = (rb"-----BEGIN ([A-Z0-9 ]{0,20})PRIVATE KEY( BLOCK)?+-----(?:"
            rb"(?>" + _INSIDE + rb"*?" + _RUN + rb")" + _INSIDE + rb"*+-----END \1PRIVATE KEY(?(2) BLOCK)-----|"
            + _BREAK + rb"*+(?:" + _HEADER + rb")*+(?>" + _BODY + rb"*?" + _RUN + rb")" + _BODY + rb"*+)")

#: Kinds of credentials in order: the pattern, the group that holds the secret, its least length.
PATTERNS = {
    "assign": (rb"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (rb"AKIA[A-Z0-9]+", 0, 16),
    "hex": (rb"[0-9a-f]{32,}", 0, 32),
    "github": (rb"gh[opsur]_[A-Za-z0-9]+", 0, 40),
    "slack": (rb"xox[abeoprs]-[A-Za-z0-9-]+", 0, 20),
    "jwt": (rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    "private": (_PRIVATE, 0, 60),
}
#: Owners from which on a candidate counts as a widely copied example.
WIDELY = 5
#: Distinct characters that a random secret has at least; placeholders such as "xxxxxxxx" have fewer.
LEAST_CHARACTERS = 5

_SPAN = "kind:string,start:bigint,end:bigint,digest:string,plain:boolean"
_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("digest", pa.string()), ("plain", pa.bool_())]))


def _spans(text: str, patterns: dict[str, tuple[re.Pattern, int, int]]) -> list[dict]:
    data = text.encode()
    low = data.lower()
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(patterns.items()):
        if kind == "assign" and not any(word in low for word in (b"passw", b"secret", b"token", b"api")):
            continue
        for match in pattern.finditer(data):
            secret = match[group]
            if len(secret) >= least:
                found.append((match.start(), place, match.end(), kind, secret))
    found.sort()
    spans, at, characters = [], 0, 0
    for start, _, end, kind, secret in found:
        characters, at = characters + len(data[at:start].decode()), start  # every pattern begins and ends in ASCII
        spans.append({"kind": kind, "start": characters, "end": characters + len(data[start:end].decode()),
                      "digest": hashlib.sha256(secret).hexdigest()[:32], "plain": len(set(secret)) < LEAST_CHARACTERS})
    return spans


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    patterns = {kind: (re.compile(pattern), *rest) for kind, (pattern, *rest) in PATTERNS.items()}
    for batch in batches:
        spans = [_spans(text or "", patterns) for text in batch.column("text").to_pylist()]
        rest = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*batch.select(rest).columns, pa.array(spans, _FOUND)], names=[*rest, "spans"])


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """The credentials in every whole text, and whether each one looks live.

    ``docs`` has ``doc_id``, ``text`` and the two columns named; others are ignored.
    Returns one row for each row of ``docs``: ``doc_id``, ``text_key`` (a hash of the
    text) and ``spans``, sorted by start and then in the order of ``PATTERNS``.  A span
    has ``kind``, ``start`` and ``end`` (in characters, end exclusive), ``digest`` (a
    hash of the secret, which itself is never stored), ``repositories`` and ``owners``
    (how many hold it in the whole corpus) and ``live``.  A candidate is an example, not
    live, if at least ``WIDELY`` owners hold it or if it has few distinct characters.
    Matches of one kind never overlap; those of different kinds may.  A null text has
    no spans, and rows without an owner or repository share one.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"),
        F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"), "text")
    found = materialize(rows.mapInArrow(
        _scan, f"doc_id bigint, text_key bigint, repository string, owner string, spans array<struct<{_SPAN}>>")
        .withColumn("row", F.monotonically_increasing_id()), "secrets")
    spans = found.select("row", "repository", "owner", F.posexplode("spans").alias("place", "span"))
    digest = F.col("span.digest").alias("digest")
    spread = (spans.select(digest, "owner", "repository").distinct()
              .groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("digest").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    live = (F.col("owners") < WIDELY) & ~F.col("span.plain")
    judged = (spans.select("row", "place", "span", digest).join(spread, "digest")
              .select("row", F.struct("place", "span.kind", "span.start", "span.end", "digest", "repositories", "owners",
                                      live.alias("live")).alias("span"))
              .groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("judged")))
    none = F.array().cast(judged.schema["judged"].dataType)
    judged_spans = F.transform(F.coalesce("judged", none), lambda x: x.dropFields("place"))
    return found.select("doc_id", "text_key", "row").join(judged, "row", "left").select(
        "doc_id", "text_key", judged_spans.alias("spans"))


def _blank(mask: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist()):
                parts, at = [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, end)
                texts.append(text if not spans else "".join([*parts, text[at:]]))
            names = [name for name in batch.schema.names if name != "__spans"]
            columns = [pa.array(texts, batch.column("text").type) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def mask_secrets(docs: DataFrame, mask: str = "[secret]", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``mask``.

    Overlapping spans are replaced as one.  Examples and all other text, as well as
    the other columns, stay as they are, and so does the number of rows.
    """
    found = scan_secrets(docs, repository, owner)
    live = (found.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"),
                         F.filter("spans", lambda x: x["live"]).alias("__spans"))
            .where("size(__spans) > 0").groupBy("__id", "__key").agg(F.first("__spans").alias("__spans")))
    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    return docs.join(live, same, "left").drop("__id", "__key").mapInArrow(_blank(mask), docs.schema)
