"""Language identification with multinomial naive Bayes over hashed character n-grams.

Counting is one pass over the labelled texts: every task counts n-gram buckets
per language, Spark adds the counts up.  The model is a matrix of
log-probabilities, one row of ``BUCKETS`` numbers per language, and is
broadcast; its size depends on the number of languages only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm import text as tx
from cobasket.sources.tables import read_table

BUCKETS = 1 << 16
ORDERS = (2, 3)
SMOOTHING = 0.1
#: A label column with more values than this holds no languages (there are about 7,000).
MAX_LANGUAGES = 8_000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``log_probs[i]``: n-gram log-probabilities of ``languages[i]``; ``priors``: its log share."""
    languages: list[str]
    log_probs: np.ndarray
    priors: np.ndarray


def _ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram buckets by position and order, number of positions of each text).

    ``BUCKETS`` itself stands where an n-gram would run past its text.
    """
    padded = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))
    grid = np.full((len(points), len(ORDERS)), BUCKETS, np.int32)
    for column, n in enumerate(ORDERS):
        h = np.full(len(points) - n + 1, n, np.uint64)
        for k in range(n):
            h = h * np.uint64(0x9E3779B97F4A7C15) + points[k:k + len(h)]
        bucket = ((h >> np.uint64(40)) ^ (h >> np.uint64(20))) % np.uint64(BUCKETS)
        grid[:len(h), column] = np.where(left[:len(h)] >= n, bucket, BUCKETS)
    return grid, lengths


def _pieces(texts: list[str], size: int = 1 << 19) -> Iterator[tuple[list[int], list[str]]]:
    """(row numbers, texts) of about ``size`` characters; longer texts come in several pieces."""
    rows, parts, total = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(1, len(text)), size):
            part = text[at:at + size]
            if parts and total + len(part) > size:
                yield rows, parts
                rows, parts, total = [], [], 0
            rows.append(row)
            parts.append(part)
            total += len(part)
    if parts:
        yield rows, parts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").to_pylist()
        for lang in set(langs):
            total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            own = [texts[i] for i in np.flatnonzero(langs == lang)]
            for _, parts in _pieces(own):
                total += np.bincount(_ngram_buckets(parts)[0].ravel(), minlength=BUCKETS + 1)
            total[BUCKETS] = 0
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
             pa.array(total[used], pa.int64())], ["lang", "bucket", "n"])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit the model to ``labelled(text, lang)``; rows without text or language are left out.

    Without any labelled row the model knows no language and every text is
    undetermined.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    priors = {r["lang"]: r["n"] for r in
              rows.groupBy("lang").agg(F.count("*").alias("n")).limit(MAX_LANGUAGES + 1).collect()}
    if len(priors) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(priors)
    counts = np.zeros((len(languages), BUCKETS))
    table = (rows.mapInArrow(_count_ngrams, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    if languages:
        row = np.searchsorted(np.array(languages), np.array(table["lang"].to_pylist(), str))
        counts[row, table["bucket"].to_numpy()] = table["n"].to_numpy()
    share = (counts + SMOOTHING) / (counts.sum(axis=1, keepdims=True) + SMOOTHING * BUCKETS)
    weights = np.array([priors[x] for x in languages], float)
    return LanguageModel(languages, np.log(share), np.log(weights / max(1.0, weights.sum())))


def _scores(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Log-likelihood of each text with each language."""
    scores = np.tile(model.priors, (len(texts), 1))
    padded = np.concatenate([model.log_probs, np.zeros((len(model.languages), 1))], axis=1)
    for rows, parts in _pieces(texts):
        grid, lengths = _ngram_buckets(parts)
        starts = np.cumsum(lengths) - lengths
        for column, log_probs in enumerate(padded):
            np.add.at(scores[:, column], rows, np.add.reduceat(log_probs[grid].sum(axis=1), starts))
    return scores


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    A text that is null or has no letter is ``und`` with score 0.  Ties go to
    the language that sorts first.  Columns of those names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column(text).to_pylist()
            langs, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            own = [i for i, t in enumerate(texts) if t and known.languages and any(map(str.isalpha, t))]
            if own:
                scores = _scores(known, [texts[i] for i in own])
                top = scores.argmax(axis=1)
                best[own] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                for i, k in zip(own, top):
                    langs[i] = known.languages[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(best, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, tx.schema_of(kept, "lang_pred string", "score double"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all ids, and rows without id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): the language of every document.

    The model learns from the documents that are not held out, so the held-out
    fifth shows how well it does on texts it has not seen.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
