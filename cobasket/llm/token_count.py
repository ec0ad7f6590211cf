"""Counting the tokens of a unigram vocabulary without building them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character, and a Viterbi pass carries the best score and its number of pieces.
Pieces never run from a word into the space after it, so a text is cut there
and each distinct word is counted once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from cobasket.llm.text import schema_of
from cobasket.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words kept per task, and the longest that is kept; others are counted each time.
CACHE_WORDS, CACHE_CHARS = 500_000, 40


@dataclass
class UnigramVocabulary:
    """Pieces and their scores; ``byte_pieces``: an unknown character takes one token per UTF-8 byte."""
    scores: dict[str, float]
    byte_pieces: bool = True

    def __post_init__(self) -> None:
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError("a piece runs from a word into the space after it")

    def __getstate__(self) -> dict:
        return {"scores": self.scores, "byte_pieces": self.byte_pieces}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY

    def count(self, text: str) -> tuple[int, float]:
        """(tokens, score) of the best segmentation of ``text``, whose spaces are ``SPACE``.

        Of two equally good ways to reach a character, the one with the longer
        last piece stays.  A character is unknown if it is no piece by itself.
        """
        n = len(text)
        best, counts, at = [0.0] * (n + 1), [0] * (n + 1), 0
        matches = self.automaton.iter(text) if self.scores else iter(())
        end, found = next(matches, (n, None))
        for at in range(n):
            top, pieces, single = None, 0, False
            while end == at:
                size, score = found
                score += best[at + 1 - size]
                if top is None or score > top:
                    top, pieces = score, counts[at + 1 - size] + 1
                single = single or size == 1
                end, found = next(matches, (n, None))
            if not single and (top is None or best[at] + self.unknown_score > top):
                top = best[at] + self.unknown_score
                pieces = counts[at] + (len(text[at].encode()) if self.byte_pieces else 1)
            best[at + 1], counts[at + 1] = top, pieces
        return counts[n], best[n]


def read_vocabulary(path: str | None = None) -> UnigramVocabulary:
    """The pieces of a sentencepiece model; by default the one in $TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.get_piece_size())
    return UnigramVocabulary(
        {model.id_to_piece(i): model.get_score(i) for i in ids
         if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))},
        any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``log_score`` of each whole text.

    As the tokenizer does, a text gets a space in front.  Null and empty texts
    have no tokens and score 0.
    """
    docs = docs.drop("n_tokens", "log_score")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, float]] = {}
        for batch in batches:
            counts, scores = [], []
            for value in batch.column(text).to_pylist():
                total, score = 0, 0.0
                for word in words.findall(SPACE + value.replace(" ", SPACE)) if value else ():
                    found = known.get(word)
                    if found is None:
                        found = shared.value.count(word)
                        if len(word) <= CACHE_CHARS:
                            if len(known) >= CACHE_WORDS:
                                known.clear()
                            known[word] = found
                    total += found[0]
                    score += found[1]
                counts.append(total)
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "n_tokens", "log_score"])

    return docs.mapInArrow(count, schema_of(docs, "n_tokens long", "log_score double"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, log_score) of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return count_tokens(docs, read_vocabulary()).drop("text")
