"""Web archives (WARC) with a two-level capture index.

Each task writes one archive of separately compressed records.  A payload that
occurs more than once is stored once; its other captures are revisit records
that refer to it.  The index sorts all captures by their URL with the host
reversed, packs them into compressed blocks, and keeps a sparse directory with
the first key of each block.  A lookup searches the directory for the blocks
that can hold a key, reads those byte ranges, searches the lines within, and
reads the byte range of each record found.

Archives and index live in any store that PyArrow and Spark both reach.  File
names are new for every attempt of a task, and only files named in the written
tables count, so a repeated task does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.batches import PIECE_BYTES, sorted_runs
from chanlake.session import fresh_dir
from chanlake.sources.store import written
from chanlake.sources.tables import read_table

BLOCK_LINES = 2000
BLOCKS_PER_TASK = 4
_CAPTURE = "key string, page_id long, file string, offset long, length long"
_BLOCK = "key string, page_id long, first long, file string, offset long, length long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def url_key(url: str | None) -> str:
    """The URL with its host reversed and without its scheme, so that pages of a site sort together.

    NULL has the key of an empty URL.
    """
    text = quote(url or "", safe=":/?#[]@!$&'()*+,;=%-._~")
    try:
        parts = urlsplit(text)
        host, port = (parts.hostname or ""), parts.port
    except ValueError:
        return text.lower()
    place = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{place}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    return int(record_id[10:-1]) if record_id and len(record_id) > 11 else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A compressed response record, or a revisit record when ``refers_to`` names the page that holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%-._~')}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_record_id(refers_to)}"]
    pack = zlib.compressobj(wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _headers(raw: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:])


def decode_record(raw: bytes) -> tuple:
    """The columns of one record; a stored payload that does not match its digest is an error."""
    head, block = zlib.decompress(raw, wbits=31).split(b"\r\n\r\n", 1)
    fields = _headers(head)
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (_page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To")),
            digest, int(_headers(http)["Content-Length"]), payload)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record below ``folder``; return the captures.

    Of equal payloads the row with the largest page_id holds the payload, and
    the others refer to it; rows that repeat that page_id hold it as well.  NULL
    html is an empty payload.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeated = written(spark, rows.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").select("digest", "holder"), "repeated-payloads")
    rows = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        name, offset = f"{uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for page_id, url, html, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                    raw = encode_record(page_id, url, html.encode(), refers_to, date)
                    out.write(raw)
                    found.append((url_key(url), page_id, name, offset, len(raw)))
                    offset += len(raw)
                yield _batch(found, _CAPTURE)
    return written(spark, rows.mapInArrow(run, _CAPTURE), "captures")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


@dataclass
class CaptureIndex:
    """The sparse directory: per block its first key, file, offset and length, in key order.

    It has one entry per BLOCK_LINES captures, which bounds what is shared with every task.
    """

    folder: str
    first_keys: list[str]
    blocks: list[tuple[str, int, int]]

    def blocks_of(self, key: str) -> range:
        """The numbers of all blocks that can hold the key."""
        return range(max(bisect_left(self.first_keys, key) - 1, 0), bisect_right(self.first_keys, key))


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort the captures into compressed blocks below ``folder`` and return their directory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        name, offset, lines = f"{uuid4().hex}.idx.gz", 0, []
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:

            def flush() -> pa.RecordBatch:
                nonlocal offset, lines
                raw = zlib.compress("\n".join(lines).encode())
                out.write(raw)
                key, page_id, _, first, _ = lines[0].split(" ")
                entry = (key, int(page_id) if page_id else None, int(first), name, offset, len(raw))
                offset, lines = offset + len(raw), []
                return _batch([entry], _BLOCK)

            for batch in batches:
                for row in zip(*[c.to_pylist() for c in batch.columns]):
                    lines.append(" ".join("" if v is None else str(v) for v in row))
                    if len(lines) == BLOCK_LINES:
                        yield flush()
            if lines:
                yield flush()

    ordered = captures.repartitionByRange("key", "page_id", "offset").sortWithinPartitions("key", "page_id", "offset")
    directory = written(captures.sparkSession, ordered.mapInArrow(run, _BLOCK), "capture-directory")
    # Blocks of one key are told apart by the rest of the sort key, so the directory has the order of the lines.
    rows = list(directory.orderBy("key", "page_id", "first").toLocalIterator())
    return CaptureIndex(folder, [r["key"] for r in rows], [(r["file"], r["offset"], r["length"]) for r in rows])


def look_up(urls: DataFrame, index: CaptureIndex) -> DataFrame:
    """Every record captured for the URLs in column ``url``; a URL that was never captured gives no row."""
    shared = urls.sparkSession.sparkContext.broadcast(index)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [url_key(u.as_py()) for u in batch.column(0)]
            yield _batch([(k, b) for k in keys for b in shared.value.blocks_of(k)], "key string, block long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(shared.value.folder)

        def cut(file, offset: int, length: int) -> bytes:
            file.seek(offset)
            return file.read(length)

        for run in sorted_runs(batches, ["block"]):
            name, offset, length = shared.value.blocks[run.column("block")[0].as_py()]
            with store.open_input_file(f"{root}/{name}") as file:
                lines = zlib.decompress(cut(file, offset, length)).decode().split("\n")
            keys, found = [line.split(" ", 1)[0] for line in lines], []
            for key in run.column("key").to_pylist():
                found += [line.split(" ") for line in lines[bisect_left(keys, key): bisect_right(keys, key)]]
            places: dict[str, list[tuple[int, int]]] = {}
            for _, _, name, offset, length in found:
                places.setdefault(name, []).append((int(offset), int(length)))
            for name, records in places.items():
                read, size = [], 0
                with store.open_input_file(f"{root}/{name}") as file:
                    for place in sorted(records):
                        read.append(decode_record(cut(file, *place)))
                        size += read[-1][5]
                        if size > PIECE_BYTES:
                            yield _batch(read, _RECORD)
                            read, size = [], 0
                if read:
                    yield _batch(read, _RECORD)

    places = urls.select("url").mapInArrow(locate, "key string, block long").distinct()
    tasks = -(-len(index.blocks) // BLOCKS_PER_TASK) or 1
    return places.repartition(tasks, "block").sortWithinPartitions("block").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pages`` table written to archives, indexed, and read back by looking up each of its URLs."""
    pages, folder = read_table(spark, data_dir, "pages"), fresh_dir(spark, "archives")
    index = build_index(write_archives(pages, folder), folder)
    return look_up(pages.select("url").distinct(), index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
