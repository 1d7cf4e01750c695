"""Pages read back from their archives, and lookups in the two-level index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelkit.llm import archives
from panelkit.llm.archives import read_captures, store_address, url_key, write_archives

SCHEMA = "page_id bigint, url string, html string, digest string"


def pages() -> list[tuple[int | None, str | None, str | None, str]]:
    # Made-up pages; many share one address, one payload or both.
    rows = [(i, f"https://s{i % 7}.example.com/{i % 50}?q={i}", f"<p>é {i}\r\n\r\nWARC/1.1</p>", "x") for i in range(300)]
    rows += [(i, "http://hot.example.org/", "<html>same</html>", "x") for i in range(300, 500)]
    return rows + [(500, None, None, "x"), (501, "no url", "", "x"), (-3, "http://a.b/\r\nX: y", "long " * 50000, "x"),
                   (None, "http://a.b/", "<html>same</html>", "x")]


@pytest.mark.parametrize("lines, least", [(1000, 0), (7, 5)])
def test_pages_read_back(spark, scratch, monkeypatch, lines, least):
    monkeypatch.setattr(archives, "BLOCK_LINES", lines)
    rows = pages()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    shards = write_archives(table, f"file:{scratch}/new", least)
    found = {r.page_id: r for r in read_captures(table, f"file:{scratch}/new", shards).collect()}
    assert len(found) == len(rows)
    newest = {}
    for page_id, _, html, _ in rows:
        if page_id is not None and len((html or "").encode()) >= least:
            newest[html or ""] = max(page_id, newest.get(html or "", page_id))
    for page_id, url, html, _ in rows:
        data, got = (html or "").encode(), found[page_id]
        original = newest.get(html or "", page_id)
        refers_to = original if page_id is not None and original != page_id else None
        assert (got.url, got.payload_bytes, got.refers_to) == (url, len(data), refers_to)
        assert got.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got.record_type == ("response" if refers_to is None else "revisit")
        assert got.payload == (None if refers_to is not None else data)
    missing = spark.createDataFrame([("http://zz.example/", 1), ("http://hot.example.org/", 1)], "url string, page_id bigint")
    assert read_captures(missing, f"{scratch}/new", shards).collect() == []
    names = [n for n in os.listdir(f"{scratch}/new") if n.startswith("pages-") and n.endswith(".gz")]
    with gzip.open(f"{scratch}/new/{names[0]}") as f:
        assert f.readline() == b"WARC/1.1\r\n"


def test_no_pages(spark, scratch):
    table = spark.createDataFrame([], SCHEMA)
    assert read_captures(table, scratch, write_archives(table, scratch)).collect() == []


def test_url_keys(spark):
    urls = {"https://User@WWW.Example.com:80/A/b?C=d#e": "com:80,example,www)/A/b?C=d", "//x.y": "y,x)",
            "mailto:a@b": "mailto:a@b", "": ""}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_key(F.col("url")).alias("key"))
    assert {r.url: r.key for r in rows.collect()} == urls


def test_records_have_the_fields_that_the_format_requires(spark, scratch):
    rows = [(1, 'http://a.b/é?x="1"&y=%20', "<p>same</p>", ""), (2, "http://c.d/", "<p>same</p>", ""), (2, "http://c.d/", "<p>same</p>", "")]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch}/new")
    data = b"".join(gzip.open(f"{scratch}/new/{n}").read() for n in os.listdir(f"{scratch}/new") if n.endswith(".warc.gz"))
    records = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode("ascii").split("\r\n")
        assert version == "WARC/1.1"
        records.append(dict(line.split(": ", 1) for line in lines))
        length = int(records[-1]["Content-Length"])
        assert rest[length:length + 4] == b"\r\n\r\n"
        data = rest[length + 4:]
    assert len({r["WARC-Record-ID"] for r in records}) == 3
    for record in records:
        datetime.strptime(record["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
    revisit = next(r for r in records if r["WARC-Type"] == "revisit")
    assert revisit["WARC-Target-URI"] == "http://a.b/%C3%A9?x=%221%22&y=%20"
    assert revisit["WARC-Refers-To-Target-URI"] == "http://c.d/"


def test_folders_of_any_scheme_that_spark_uses():
    assert store_address("s3a://bucket/a b/c") == "s3://bucket/a b/c"
    assert store_address("file:///tmp/x") == store_address("file:/tmp/x") == store_address("/tmp/x") == "/tmp/x"
    assert store_address("hdfs://name:9000/x") == "hdfs://name:9000/x"
