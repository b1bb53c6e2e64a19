"""Archives read back as they were written, through the index."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from chanlake.llm import warc
from chanlake.session import fresh_dir

PAGES = [(1, "http://www.example.com/a?b=1", "<p>é</p>"), (2, "https://example.com/", "<p>é</p>"), (3, None, None), (4, "", ""),
         (5, "http://example.com:8080/x y\n", "a\r\n\r\nb"), (6, "not a url", "z"), (7, "http://[bad", "z"), (9, "http://www.example.com/a?b=1", "new"),
         (None, "http://n.example/", "only"), (11, "http://same.example/", "s"), (11, "http://same.example/", "s")]


def archive(spark, pages):
    folder = fresh_dir(spark, "test-archives")
    return warc.build_index(warc.write_archives(pages, folder), folder)


def test_round_trip_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, digest int").repartition(3)
    rows = warc.look_up(pages, archive(spark, pages)).collect()
    holder = {}
    for page_id, _, html in PAGES:
        holder[html or ""] = max(holder.get(html or "") or -1, page_id or -1)
    expected = []
    for page_id, _, html in PAGES:
        raw = (html or "").encode()
        revisit = page_id is not None and page_id != holder[html or ""]
        expected.append((page_id, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "revisit" if revisit else "response",
                         holder[html or ""] if revisit else None, None if revisit else raw))
    found = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in rows]
    plain = lambda rows: sorted([tuple(str(v or None) for v in r) for r in rows])
    assert plain(found) == plain(expected)


def test_lookup_finds_all_captures_of_a_hot_url_and_nothing_for_others(spark):
    rows = [(i, "http://hot.example/" if i % 3 else f"http://h{i}.example/", f"page {i}") for i in range(7000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archive(spark, pages)
    asked = spark.createDataFrame([("http://hot.example/",), ("http://h3.example/",), ("http://never.example/",)], "url string")
    found = {r["page_id"] for r in warc.look_up(asked, index).select("page_id").collect()}
    assert found == {i for i, url, _ in rows if "hot" in url} | {3}


def test_every_page_of_a_url_with_many_blocks_comes_back(spark):
    pages = spark.range(24_000, numPartitions=8).select(
        F.col("id").alias("page_id"), F.when(F.col("id") % 3 > 0, "http://hot.example/").otherwise(F.concat(F.lit("http://h.example/"), "id")).alias("url"),
        F.concat(F.lit("page "), F.col("id") % 5000).alias("html"))
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        for _ in range(2):  # file names, which are random, must not matter
            found = warc.look_up(pages.select("url").distinct(), archive(spark, pages)).select("page_id")
            assert (found.count(), found.distinct().count()) == (24_000, 24_000)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_keys_and_record_format():
    assert warc.url_key("https://www.Example.com/a/b?c=d") == "com,example,www)/a/b?c=d"
    assert warc.url_key("http://example.com:8080") == "com,example:8080)/"
    text = gzip.decompress(warc.encode_record(5, "http://e.example/", b"abc", None, "2024-01-01T00:00:00Z"))
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(b"\r\n\r\nabc\r\n\r\n")


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.look_up(pages, archive(spark, pages)).count() == 0
