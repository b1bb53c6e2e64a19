"""Near-duplicate components against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from chanlake.llm import similarity_join
from chanlake.llm.similarity_join import similar_documents
from chanlake.llm.words import shingle_sets


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[doc_id] = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
                        else {tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def result(spark, rows, schema="doc_id long, text string"):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"])
            for r in similar_documents(spark.createDataFrame(rows, schema)).collect()}


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    licence = "this text is licensed under terms that every second document repeats word for word".split()
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "One  TWO"), (5, "one two three"), (6, "É one")]
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.choice([6, 12, 40, 150, 600]))
        if rng.random() < 0.5:
            base += licence
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    assert result(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("block_nodes, unit_rows", [(similarity_join.BLOCK_NODES, similarity_join.UNIT_ROWS), (3, 5)])
def test_families_that_share_a_long_passage_stay_apart_and_chains_join(spark, monkeypatch, block_nodes, unit_rows):
    monkeypatch.setattr(similarity_join, "BLOCK_NODES", block_nodes)
    monkeypatch.setattr(similarity_join, "UNIT_ROWS", unit_rows)
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    rows = []
    for family in range(12):
        own = [f"f{family}x{i}" for i in range(20)]
        for _ in range(8):
            copy = passage + own
            copy[rng.randrange(len(copy))] = f"edit{len(rows)}"
            rows.append((len(rows), " ".join(copy)))
    chain = [f"c{i}" for i in range(100)]
    for step in range(12):
        chain[step * 8] = f"changed{step}"
        rows.append((len(rows), " ".join(chain)))
    assert result(spark, rows) == brute_force(rows)


def test_empty_table_and_other_columns(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "a b c d e f", 5, "x"), (2, "a b c d e f", 6, "y")]
    assert result(spark, rows, "doc_id long, text string, node long, label string") == {1: (2, 1), 2: (2, 1)}


def test_shingles_do_not_depend_on_neighbouring_texts():
    texts = ["a b c d e f g", "", None, "x", "a b c d e f g", "ab c", "a bc"]
    together = shingle_sets(pa.array(texts))
    assert [s.tolist() for s in together] == [shingle_sets(pa.array([t], pa.string()))[0].tolist() for t in texts]
    assert together[0].tolist() == together[4].tolist() and together[5].tolist() != together[6].tolist()
