"""Message search against scores worked out in plain Python; the messages are made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from chanlake.operators.search import best_matches


def test_search_equals_brute_force(spark):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["cream", "pill", "new", "price", "soap", "oil"], k=rng.randint(1, 9))) for i in range(60)}
    texts |= {60: texts[3], 61: "", 62: None, 63: "!"}
    phrases = ["cream", "Pill  oil pill", "absent", "", "!"]
    words = {i: t.split() for i, t in texts.items() if t and t != "!"}
    mean = sum(map(len, words.values())) / len(words)
    want = {}
    for phrase in phrases:
        scores = {}
        for word in set(phrase.lower().split()):
            n = sum(word in w for w in words.values())
            for i, w in words.items():
                if uses := w.count(word):
                    scores[i] = scores.get(i, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * uses / (
                        uses + 1.2 * (0.25 + 0.75 * len(w) / mean))
        for rank, i in enumerate(sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:10], 1):
            want[phrase, rank] = i, scores[i]
    found = best_matches(spark.createDataFrame(list(texts.items()), "message_id long, message_text string"),
                         spark.createDataFrame([(p,) for p in phrases + phrases[:1]], "phrase string")).collect()
    assert {(r.phrase, r["rank"]): r.message_id for r in found} == {k: v[0] for k, v in want.items()}
    assert [r.score for r in found] == pytest.approx([want[r.phrase, r["rank"]][1] for r in found])


def test_search_of_no_messages_is_empty(spark):
    none = spark.createDataFrame([], "message_id long, message_text string")
    assert best_matches(none, spark.createDataFrame([("cream",)], "phrase string")).count() == 0
