"""Token counts of a unigram tokenizer, without making the tokens.

A text is cut before each space, and every part is segmented on its own, as
tokenizers with a word-start mark do.  An Aho-Corasick automaton lists the
vocabulary pieces that end at each character; dynamic programming keeps, per
character, the best score of a segmentation and its number of pieces.  Of
equal scores the one whose last piece starts earliest wins.  A character that
is no piece itself may count as unknown; it is then spelt in byte pieces where
the vocabulary has them, and else joins unknown neighbours in one token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from chanlake.sources.tables import read_table

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000
VOCABULARY_FILE = "piece_bpe_32k.model"


@dataclass
class Vocabulary:
    """Piece scores, the score of an unknown character, and whether unknown characters are spelt in bytes."""

    scores: dict[str, float]
    unknown: float
    bytes_known: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces and scores of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    normal = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in normal},
                      min(model.get_score(i) for i in normal) - UNKNOWN_PENALTY, any(model.is_byte(i) for i in every))


class Counter:
    """Counts the tokens of texts, remembering the counts of recent words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.singles = {p for p in vocabulary.scores if len(p) == 1}
        self.unknown, self.bytes_known = vocabulary.unknown, vocabulary.bytes_known
        self.known: dict[str, int] = {}

    def pieces(self, word: str) -> int:
        """The number of tokens of the best segmentation of one word."""
        size = len(word)
        best: list[float] = [0.0] + [float("-inf")] * size
        count = [0] * (size + 1)
        open_end = [False] * (size + 1)  # whether the last token is an unknown one that a neighbour can join
        done = 0 if not self.singles.issuperset(word) else size

        def as_unknown(end: int) -> None:
            char = word[end - 1]
            if char not in self.singles and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                added = len(char.encode("utf-8", "replace")) if self.bytes_known else not open_end[end - 1]
                count[end], open_end[end] = count[end - 1] + added, not self.bytes_known

        for last, (length, score) in self.automaton.iter(word):
            while done < last:
                done += 1
                as_unknown(done)
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1], count[last + 1], open_end[last + 1] = best[start] + score, count[start] + 1, False
        while done < size:
            done += 1
            as_unknown(done)
        return count[size]

    def tokens(self, text: str | None) -> int:
        """The number of tokens of a text; NULL and empty texts have none."""
        if not text:
            return 0
        words = text.replace(WORD_START, " ").split(" ")
        if not words[0]:
            del words[0]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.pieces(WORD_START + word)
        return sum(map(self.known.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row (doc_id, n_tokens) per row of ``docs`` (doc_id, text); other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            counts = [counter.tokens(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table; the vocabulary's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(os.path.join(folder, VOCABULARY_FILE)))
