"""Web archives with an index that finds one capture among billions.

Pages go into WARC files, one compressed member for each record.  The index has two
levels.  Its lines, sorted by the URL with the host reversed, are packed into
compressed blocks, and a sparse directory holds the first key of each block.  A
lookup searches the directory, reads one block, and reads the record's bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize

#: Index lines in a block.
BLOCK_LINES = 1000

_CAPTURES = "key string, page_id bigint, file string, offset bigint, length bigint"
_DIRECTORY = "key string, page_id bigint, file string, offset bigint, length bigint, shard string"
_RECORDS = ("url string, page_id bigint, record_type string, payload binary, payload_bytes bigint, "
            "payload_digest string, refers_to bigint")
_FIRST = -(2 ** 63)  # stands for a null page_id, which sorts first


def url_key(url: Column) -> Column:
    """A sort key that keeps the pages of a domain together: ``com,example,www)/path?query``."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.when(url.rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))).otherwise(url)


def store_address(folder: str) -> str:
    """A folder as Spark names it, in the form that Arrow's file systems know."""
    return re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", folder))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store_address(folder))


def _address(url: str | None) -> str:
    """A URL in ASCII, percent-encoded where a header or an address can't hold a character."""
    return quote(url, safe="%:/?#[]@!$&'()*+,;=~") if url else "about:blank"


def _record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None,
            original: str | None = None) -> bytes:
    """One WARC record; a revisit has the headers of the response, but not its payload.

    ``original`` is the URL of the response that a revisit ``refers_to``.  The page ids stand in
    fields of their own, since a record's id must be unique and pages may be repeated.
    """
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = response if refers_to is not None else response + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_address(url)}",
        f"Page-ID: {page_id}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To-Target-URI: {_address(original)}", f"WARC-Refers-To-Date: {date}",
                  f"Refers-To-Page-ID: {refers_to}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    response, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "record_type": fields["WARC-Type"], "payload": payload if refers_to is None else None,
        "payload_bytes": int(response.rpartition(b" ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": refers_to and int(refers_to),
    }


def _write_records(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, file, offset = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            file = file or store.open_output_stream(f"{path}/{name}", compression=None)
            offsets, lengths = [], []
            for page_id, url, html, *response in zip(*(batch.column(c).to_pylist() for c in (
                    "page_id", "url", "html", "refers_to", "original"))):
                data = gzip.compress(_record(page_id, url, (html or "").encode(), date, *response), 3, mtime=0)
                file.write(data)
                offsets.append(offset)
                lengths.append(len(data))
                offset += len(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("page_id"), pa.array([name] * len(offsets), pa.string()),
                 pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                names=["key", "page_id", "file", "offset", "length"])
        if file:
            file.close()
    return run


def _write_index(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, file, offset, lines, blocks = f"index-{uuid.uuid4().hex}.gz", None, 0, [], []

        def flush() -> int:
            data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), 6, mtime=0)
            file.write(data)
            blocks.append({"key": lines[0][0], "page_id": lines[0][1], "file": name, "offset": offset,
                           "length": len(data), "shard": name})
            lines.clear()
            return offset + len(data)

        for batch in batches:
            file = file or store.open_output_stream(f"{path}/{name}", compression=None)
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    offset = flush()
        if lines:
            flush()
        if file:
            file.close()
            with store.open_output_stream(f"{path}/{name}.directory", compression=None) as out:
                out.write(json.dumps([[b["key"], b["page_id"], b["offset"], b["length"]] for b in blocks]).encode())
            yield pa.RecordBatch.from_pylist(blocks[:1], schema=_FIRST_BLOCK)
    return run


_FIRST_BLOCK = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                          ("offset", pa.int64()), ("length", pa.int64()), ("shard", pa.string())])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes pages as WARC records, with their index, into a new folder.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  The
    payload is the HTML in UTF-8, and nothing if it is null.  Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest ``page_id`` is
    stored as a response, and the others are revisits that refer to it.  A page
    without a ``page_id`` is always a response.  Rows that repeat a page are all stored.

    Executors write to ``folder``, so it must be shared.  Every attempt of a task writes
    files of its own, and the index names those of the attempts that ended well.
    Returns the first key of each index file (``shard``), for ``read_captures``.
    """
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html",
                         url_key(F.col("url")).alias("key"), F.sha1(html).alias("digest"))
    repeated = (pages.where(F.octet_length(html) >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("newest"), F.max_by("url", "page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    older = F.when(F.col("page_id") < F.col("newest"), F.col("newest"))
    captures = materialize(
        pages.join(repeated, "digest", "left").select("key", "page_id", "url", "html", older.alias("refers_to"), "original")
        .mapInArrow(_write_records(folder, date), _CAPTURES), "archives")
    return materialize(
        captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
        .mapInArrow(_write_index(folder), _DIRECTORY), "archives")


def _find(folder: str, shards: list[tuple[tuple[str, int], str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)

        @lru_cache(maxsize=64)
        def file(name: str) -> pa.NativeFile:
            return store.open_input_file(f"{path}/{name}")

        @lru_cache(maxsize=4)
        def directory(name: str) -> list[tuple[tuple[str, int], int, int]]:
            with store.open_input_stream(f"{path}/{name}.directory", compression=None) as f:
                return [(_order(key, page), offset, length) for key, page, offset, length in json.loads(f.read())]

        @lru_cache(maxsize=4)
        def block(name: str, offset: int, length: int) -> list[tuple[tuple[str, int], str, int, int]]:
            lines = gzip.decompress(file(name).read_at(length, offset)).decode().split("\n")
            return [(_order(key, page), *place) for key, page, *place in map(json.loads, lines)]

        def captures(wanted: tuple[str, int]) -> Iterator[dict]:
            name = shards[max(0, bisect_right(shards, wanted, key=itemgetter(0)) - 1)][1]
            blocks = directory(name)
            first = max(0, bisect_left(blocks, wanted, key=itemgetter(0)) - 1)
            for _, offset, length in blocks[first:bisect_right(blocks, wanted, key=itemgetter(0))]:
                lines = block(name, offset, length)
                for line in lines[bisect_left(lines, wanted, key=itemgetter(0)):
                                  bisect_right(lines, wanted, key=itemgetter(0))]:
                    yield _parse(gzip.decompress(file(line[1]).read_at(line[3], line[2])))

        schema = pa.schema([("url", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
                            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("refers_to", pa.int64())])
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("url", "page_id", "key")]
            rows, held = [], 0
            for url, page_id, key in zip(*columns):
                for found in captures(_order(key, page_id)):
                    rows.append({"url": url, "page_id": page_id, **found})
                    held += len(found["payload"] or b"")
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def _order(key: str, page_id: int | None) -> tuple[str, int]:
    return key, _FIRST if page_id is None else page_id


def read_captures(wanted: DataFrame, folder: str, shards: DataFrame) -> DataFrame:
    """Reads the captures of the wanted pages back from the archives.

    ``wanted`` has ``url`` and ``page_id``, and ``shards`` is what ``write_archives``
    returned.  Returns one row for each capture: ``url``, ``page_id``, ``record_type``
    (response or revisit), ``payload`` (null for a revisit), ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) of the full payload, and ``refers_to``.  Pages
    that were never captured have no row.

    Lookups are sorted like the index, so a task reads each of its blocks once.  Every
    task gets the first keys of the index files, of which there are no more than
    shuffle partitions; the directory of a file is read where it is needed.
    """
    first = sorted((_order(s.key, s.page_id), s.shard) for s in shards.select("key", "page_id", "shard").collect())
    wanted = wanted.select("url", F.col("page_id").cast("bigint").alias("page_id")).distinct()
    wanted = wanted.withColumn("key", url_key(F.col("url"))).repartitionByRange("key", "page_id")
    if not first:
        return wanted.sparkSession.createDataFrame([], _RECORDS)
    return wanted.sortWithinPartitions("key", "page_id").mapInArrow(_find(folder, first), _RECORDS)
