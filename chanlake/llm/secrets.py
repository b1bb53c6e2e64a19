"""Finds secrets in texts, also below nested URL, Unicode, base64 and compressed encodings.

Every text starts a worklist.  Each layer on it is scanned for secrets, and
each part that can be decoded becomes a layer of its own, until none is left.
A decoded text that was seen before at the same place is not opened again, so
encodings that lead back to themselves end.  Base64 that is wrapped over lines,
as mail and key files have it, is joined before it is decoded.  Compressed parts
are unpacked and scanned piece by piece, so their length does not count towards
the memory.  Every character of a layer knows which characters of the document
it came from, so a secret is reported where it stands in the document, however
deep it was found.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chanlake.llm.spans import Span, apart, digest, joined
from chanlake.sources.tables import read_table

KINDS = ("assign", "access", "hex")
# Compressed layers are read in pieces of about this size, cut at line ends that no secret and no encoding crosses.
PIECE = 1 << 20
# How wide the full lines of a wrapped encoding may be.
WRAPPED_WIDTHS = range(60, 77)
# A longer line is read in pieces of this size, each of which repeats the last PIECE characters of the one before.
LONGEST_LINE = 64 << 20

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_URL_RUN = re.compile(r"(?<![^\s%])[^\s%]*%[0-9A-Fa-f]{2}\S*")
_URL_PART = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE_RUN = re.compile(r"(?<![^\s\\])[^\s\\]*\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})\S*")
_UNICODE_PART = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"[\x20\t]*+\r?\n[\x20\t]*+([A-Za-z0-9+/_-]{1,76}+={0,2})(?![A-Za-z0-9+/_=-])")
_BASE64_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
_PACKED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")


def scan(text: str) -> list[Span]:
    """The secrets that stand in the text itself, by start, then kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class _Everywhere:
    """One place for every character of a text."""

    def __init__(self, place: int):
        self.place = place

    def __getitem__(self, index: int) -> int:
        return self.place


Places = list[int] | _Everywhere
Layer = tuple[str, Places, Places]  # a decoded text, and where each character starts and ends in its source


def _replaced(text: str, start: int, end: int, part: re.Pattern, decode) -> Layer:
    """text[start:end] with every match of ``part`` decoded."""
    out, starts, ends, at = [], [], [], start

    def plain(until: int) -> None:
        out.append(text[at:until])
        starts.extend(range(at, until))
        ends.extend(range(at + 1, until + 1))

    for m in part.finditer(text, start, end):
        plain(m.start())
        new = decode(m)
        out.append(new)
        starts.extend([m.start()] * len(new))
        ends.extend([m.end()] * len(new))
        at = m.end()
    plain(end)
    return "".join(out), starts, ends


def _escaped(m: re.Match) -> str:
    char = chr(int(m[1] or m[2], 16))
    return char if not 0xD800 <= ord(char) < 0xE000 else "�"


def _readable(raw: bytes) -> str | None:
    """The bytes as text, when they are UTF-8 without control characters other than white space."""
    try:
        text = raw.decode()
    except UnicodeDecodeError:
        return None
    return text if text and not _CONTROL.search(text) else None


def _inflated(raw: bytes, depth: int) -> Iterator[bytes]:
    """The bytes below ``depth`` layers of compression, at most PIECE at a time."""
    if depth == 0:
        yield raw
        return
    unpack = [zlib.decompressobj(47) for _ in range(depth)]
    waiting, at = [raw] + [b""] * (depth - 1), 0
    while at >= 0:
        piece = unpack[at].decompress(waiting[at], PIECE)
        waiting[at] = unpack[at].unconsumed_tail
        if not piece:
            more = unpack[at].unused_data
            if len(more) < 2:
                at -= 1
            elif more.startswith(_PACKED[0]):  # gzip files may follow each other
                unpack[at], waiting[at] = zlib.decompressobj(47), more
            else:
                return
        elif at + 1 < depth:
            at += 1
            waiting[at] = piece
        else:
            yield piece


def _packed_layers(raw: bytes) -> int | None:
    """How many layers of compression lie over the content of ``raw``; None if they lead back to themselves."""
    depth, seen = 0, {hashlib.sha256(raw).digest()}
    head = raw[:2]
    while head.startswith(_PACKED):
        content, head = hashlib.sha256(), b""
        try:
            for piece in _inflated(raw, depth + 1):
                content.update(piece)
                head = (head + piece[:2])[:2]
        except zlib.error:  # a text that only starts like a compressed stream
            return depth
        if content.digest() in seen:
            return None
        seen.add(content.digest())
        depth += 1
    return depth


def _line_end(text: str) -> int:
    """Where the last line ends that no wrapped encoding continues; 0 if there is none."""
    end = text.rfind("\n") + 1
    while end:
        start = text.rfind("\n", 0, end - 1) + 1
        line = text[start:end].strip()
        if len(line) not in WRAPPED_WIDTHS or not _BASE64.fullmatch(line):
            break
        end = start
    return end


def _unpacked(raw: bytes) -> Iterator[str]:
    """The text below all compression of ``raw``, in pieces; none if it is not readable."""
    depth = _packed_layers(raw)
    if depth is None:
        return

    def texts() -> Iterator[str]:
        decoder = codecs.getincrementaldecoder("utf-8")()
        return map(decoder.decode, _inflated(raw, depth))

    try:
        if any(_CONTROL.search(text) for text in texts()):
            return
    except UnicodeDecodeError:
        return
    rest = ""
    for text in texts():
        rest += text
        if len(rest) >= PIECE and (cut := _line_end(rest)):
            yield rest[:cut]
            rest = rest[cut:]
        while len(rest) >= LONGEST_LINE:
            yield rest[:LONGEST_LINE]
            # base64 is read in groups of four characters, so the next piece starts with a whole group
            again = LONGEST_LINE - PIECE
            rest = rest[again - (again - len(rest[:again].rstrip(_BASE64_CHARS))) % 4:]
    if rest:
        yield rest


def _wrapped_lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The lines of the encoding whose first line is text[start:end]: full ones of one width, then one that may be shorter."""
    lines, width = [(start, end)], end - start
    while end - start == width and text[end - 1] != "=" and (m := _NEXT_LINE.match(text, end)) and len(m[1]) <= width:
        start, end = m.span(1)
        lines.append((start, end))
    return lines


def _decoded(text: str, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """What the base64 text on ``lines`` says, if it is readable."""
    coded = "".join(text[a:b] for a, b in lines).rstrip("=").translate(str.maketrans("-_", "+/"))
    if len(coded) % 4 == 1:
        return
    try:
        raw = base64.b64decode(coded + "=" * (-len(coded) % 4))
    except binascii.Error:
        return
    if raw.startswith(_PACKED):
        for inner in _unpacked(raw):
            yield inner, _Everywhere(lines[0][0]), _Everywhere(lines[-1][1])
    elif inner := _readable(raw):
        chars = range(*lines[0]) if len(lines) == 1 else [i for line in lines for i in range(*line)]
        at = [0]
        for char in inner:
            at.append(at[-1] + len(char.encode()))
        yield inner, [chars[a * 4 // 3] for a in at[:-1]], [chars[min(len(chars), -(-b * 4 // 3)) - 1] + 1 for b in at[1:]]


def _layers(text: str) -> Iterator[Layer]:
    """Every part of the text that one of the encodings explains, decoded.

    Wrapped encodings come as a whole first, then each line on its own, as
    lines of one width may also be encodings of their own.
    """
    runs, done = [m.span() for m in _BASE64.finditer(text)], 0
    for start, end in runs:
        if start >= done and end - start in WRAPPED_WIDTHS:
            lines = _wrapped_lines(text, start, end)
            done = lines[-1][1]
            for chosen in (lines, lines[:-1]):  # the last one may be a word that follows
                layer = None
                if len(chosen) > 1:
                    for layer in _decoded(text, chosen):
                        yield layer
                if layer:
                    break
    for run in runs:
        yield from _decoded(text, [run])
    if "\\" in text:
        for m in _UNICODE_RUN.finditer(text):
            yield _replaced(text, *m.span(), _UNICODE_PART, _escaped)
    if "%" in text:
        for m in _URL_RUN.finditer(text):
            yield _replaced(text, *m.span(), _URL_PART, lambda p: bytes.fromhex(p[0].replace("%", "")).decode(errors="replace"))


def _placed(text: str, starts: Places, ends: Places) -> Iterator[Layer]:
    """The layers of a text that is itself a layer, with their places in the document."""
    for inner, s, e in _layers(text):
        if isinstance(starts, _Everywhere):
            yield inner, starts, ends
        elif isinstance(s, _Everywhere):
            yield inner, _Everywhere(starts[s.place]), _Everywhere(ends[e.place - 1])
        else:
            yield inner, [starts[i] for i in s], [ends[i - 1] for i in e]


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The secrets that stand in the text itself, and all secrets, hidden ones included.

    A hidden secret that overlaps one of the same kind already found is the same one.
    """
    base = scan(text)
    found = {kind: [s for s in base if s[0] == kind] for kind in KINDS}  # by start, none overlapping
    seen = {(hashlib.sha256(text.encode()).digest(), 0, len(text))}
    work = [_layers(text)]
    while work:
        if (new := next(work[-1], None)) is None:
            work.pop()
            continue
        inner, starts, ends = new
        layer = hashlib.sha256(inner.encode()).digest(), starts[0], ends[-1]
        if layer in seen:
            continue
        seen.add(layer)
        for kind, a, b in scan(inner):
            span = (kind, starts[a], ends[b - 1])
            at = bisect(found[kind], span)
            if apart(span, found[kind][max(0, at - 1):at + 1]):
                found[kind].insert(at, span)
        work.append(_placed(inner, starts, ends))
    return base, sorted(sum(found.values(), []), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets_in(docs: DataFrame) -> DataFrame:
    """The secrets of every row of ``docs`` (doc_id, text).

    Output: doc_id; per kind the number of secrets in plain sight (n_assign,
    n_access, n_hex); base_sha256, the digest of their spans; spans, all
    secrets; and n_hidden, how many of those stood below an encoding.  NULL
    counts as an empty text, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, every = find_secrets(text.as_py() or "")
                kinds = [s[0] for s in base]
                rows.append((*map(kinds.count, KINDS), digest(base), joined(every), len(every) - len(base)))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),) * 2 + (pa.int64(),)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_hidden"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_hidden long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return secrets_in(read_table(spark, data_dir, "documents"))
