"""Alignment against a plain comparison of all token ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chanlake.llm import token_alignment as alignment

TEXTS = [None, "", " ", "a", "The cat's  hat,\n\tnaïve – 12,345!", "Überraschung über Überraschung", "ዋጋ 300 ብር", "a▁b", "▁", "<s> <|endoftext|> </s>",
         "<0x41> é é \x00\x01", "   lead and trail   ", "👩‍👩‍👧 emoji 🤷🏽", "\x1c x \x1d y z\xa0w", "x" * 500] + ["same text twice"] * 2


def byte_ranges(pieces: list[bytes]) -> list[tuple[int, int]]:
    out, at = [], 0
    for p in pieces:
        out.append((at, at + len(p)))
        at += len(p)
    return out


def expected(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    side_a = Tokenizer.from_file(f"{folder}/{alignment.BYTE_FILE}")
    side_a.encode_special_tokens = True
    side_b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_FILE}")
    entry = alignment._byte_entry()
    docs = []
    for text in texts:
        found = side_a.encode(f" {text}", add_special_tokens=False) if text else None
        a = [bytes(map(entry.__getitem__, t)) for t in found.tokens] if text else []
        ids_b = side_b.encode(text) if text else []
        b = [bytes([int(p[3:5], 16)]) if side_b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [side_b.id_to_piece(i)]]
        if not text or b"".join(a) != f" {text}".encode() or b"".join(b) != f" {text}".encode():
            docs.append(None)
            continue
        ra, rb = byte_ranges(a), byte_ranges(b)
        links = [(i, j) for i, x in zip(found.ids, ra) for j, y in zip(ids_b, rb) if x[0] < y[1] and y[0] < x[1]]
        groups, low = [], 0
        for end in sorted({e for _, e in ra} & {e for _, e in rb}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, r) if low <= s and e <= end) for ids, r in ((found.ids, ra), (ids_b, rb))))
            low = end
        docs.append((len(a), len(b), groups, links))
    count = Counter(pair for d in docs if d for pair in set(d[3]))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return [(n, 0, 0, 0, 0, 0, 0, "") if d is None else
            (n, d[0], d[1], len(d[2]), len(d[3]), sum(count[p] == best[p[0]] for p in d[3]), sum(count[p] for p in d[3]),
             hashlib.sha256(";".join(d[2]).encode()).hexdigest()) for n, d in enumerate(docs)]


@pytest.mark.parametrize("pairs_per_block", [200, alignment.PAIRS_PER_BLOCK])
def test_equals_all_pairs_of_ranges(spark, data_root, pairs_per_block):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("ab é\n'.,1 tion", k=rng.randrange(200))) for _ in range(100)]
    texts += [r["text"][:3000] for r in spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).limit(60).collect() if r["text"]]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    files = alignment.TokenizerFiles.read(os.environ["TOKENIZER_DIR"])
    out = alignment.align_tokens(df, files, pairs_per_block)
    assert sorted(map(tuple, out.collect())) == expected(texts)


def test_long_texts_are_cut_without_effect(monkeypatch, data_root):
    aligner = alignment.Aligner(alignment.TokenizerFiles.read(os.environ["TOKENIZER_DIR"]))
    text = "  Many words, é\x1c x \x1d and don't  stop\n now ዋጋ ብር 12 345 " * 400
    whole = aligner.align(text)
    monkeypatch.setattr(alignment, "SEGMENT_CHARS", 50)
    assert len(list(aligner.segments(text))) > 100
    cut = aligner.align(text)
    assert (cut.n_a, cut.n_b, cut.n_groups, cut.groups) == (whole.n_a, whole.n_b, whole.n_groups, whole.groups)
    assert (cut.links == whole.links).all()


def test_repeated_and_missing_ids_and_empty_table(spark):
    files = alignment.TokenizerFiles.read(os.environ["TOKENIZER_DIR"])
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    out = alignment.align_tokens(df, files).collect()
    assert len(out) == 3 and len({r["groups_sha256"] for r in out}) == 1 and {r["count_sum"] for r in out} == {3 * out[0]["n_links"]}
    assert alignment.align_tokens(df.limit(0), files).count() == 0
