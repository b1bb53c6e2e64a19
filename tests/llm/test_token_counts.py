"""Token counts against a full unigram tokenizer with the same vocabulary."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from chanlake.llm.token_counts import VOCABULARY_FILE, Counter, Vocabulary, count_tokens, read_vocabulary


def full_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    rows = [("<unk>", 0.0), *vocabulary.scores.items()]
    if vocabulary.bytes_known:
        rows += [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    out = Tokenizer(models.Unigram(rows, unk_id=0, byte_fallback=vocabulary.bytes_known))
    out.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    return out


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def test_counts_equal_the_full_tokenizer(spark, data_root, vocabulary):
    full, counter = full_tokenizer(vocabulary), Counter(vocabulary)
    texts = [r["text"] for r in spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).collect()]
    texts += ["a", " a", "a ", "a  b", "\n\n", "x\ty", "日本語 テキスト", "🙂🙂", "é", "▁x", "x" * 5000, "aaaaabbbb" * 50]
    assert [counter.tokens(t) for t in texts] == [len(full.encode(t, add_special_tokens=False).ids) for t in texts]


def test_ties_and_unknown_runs_equal_the_full_tokenizer():
    rng = random.Random(4)
    pieces = {"▁": -2.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, "aba": -3.0, "▁a": -3.0, "cd": -1.5, "bb": -1.5}
    small = Vocabulary(pieces, -13.0, False)
    full, counter = full_tokenizer(small), Counter(small)
    for _ in range(3000):
        text = "".join(rng.choices("abcd ", k=rng.randint(1, 14)))
        assert counter.tokens(text) == len(full.encode(text, add_special_tokens=False).ids), text


def test_odd_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (None, "a b", 3), (4, "a b", 3)], "doc_id long, text string, n_tokens int")
    assert [(r["doc_id"], r["n_tokens"]) for r in count_tokens(docs, vocabulary).collect()] == [(1, 0), (2, 0), (None, 2), (4, 2)]
    assert count_tokens(docs.limit(0), vocabulary).count() == 0
