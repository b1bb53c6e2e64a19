"""Text spans (kind, start, end) in code points, and how they are reported."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def joined(spans: list[Span]) -> str:
    """All spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: list[Span]) -> str:
    """The SHA-256 of the joined spans, in lower-case hex."""
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def apart(span: Span, others: list[Span]) -> bool:
    """Whether the span overlaps none of the others."""
    return all(span[2] <= o[1] or o[2] <= span[1] for o in others)
