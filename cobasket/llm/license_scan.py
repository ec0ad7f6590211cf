"""Finding license notices with an exact set-similarity join of templates and text blocks.

A block is any run of as many words as the template has, so a block and a
template always pass the length filter.  Template words are ordered by how
often the corpus uses them, rarest first.  A block that holds a share ``t`` of
a template of n words holds one of its first ``n - ceil(t * n) + 1`` words in
that order (the prefix filter), so only blocks around such words are looked at;
there the words that can still follow bound the overlap (the positional
filter) before it is counted.  Templates are a short fixed list, so documents
are scanned where they are and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm import text as tx
from cobasket.sources.tables import read_table

MIN_CONTAINMENT = 0.8


@dataclass(frozen=True)
class Template:
    """Words of a notice.  A phrase has to stand there word for word."""
    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
)
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("apache-2", "you may not use this file except in compliance with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("gpl", "licensed under the GNU General Public License"),
    Template("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
)


@dataclass
class _Index:
    """Templates as numbers of the distinct ``words``; ``prefixes[w]``: templates to look up at word w."""
    templates: Sequence[Template]
    words: np.ndarray
    numbers: list[np.ndarray]
    least: list[int]
    prefixes: list[list[int]]


def _hashes(text: str) -> np.ndarray:
    data, _ = tx.joined([text.encode()])
    return tx.words(data, tx.ALPHANUMERIC)[2]


def _numbers(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted ``words``, or -1."""
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def word_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often ``docs`` use each of the sorted word hashes ``words``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            texts = tx.utf8_texts(batch.column("text"))
            for lo, hi in tx.chunks(list(map(len, texts))):
                hashes = tx.words(tx.joined(texts[lo:hi])[0], tx.ALPHANUMERIC)[2]
                total += np.bincount(_numbers(words, hashes) + 1, minlength=len(words) + 1)[1:]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(words), np.int64)
    for row in rows.collect():  # one row per template word
        counts[row["word"]] = row["n"]
    return counts


def _index(docs: DataFrame, templates: Sequence[Template], min_containment: float) -> _Index:
    texts = [_hashes(t.text) for t in templates]
    words = np.unique(np.concatenate(texts))
    rank = np.argsort(np.argsort(word_counts(docs, words), kind="stable"))
    numbers = [_numbers(words, t) for t in texts]
    least = [len(n) if t.phrase else math.ceil(min_containment * len(n) - 1e-9) for t, n in zip(templates, numbers)]
    prefixes: list[list[int]] = [[] for _ in words]
    for i, own in enumerate(numbers):
        for word in set(own[np.argsort(rank[own], kind="stable")][:len(own) - least[i] + 1].tolist()):
            prefixes[word].append(i)
    return _Index(templates, words, numbers, least, prefixes)


def _blocks(index: _Index, i: int, doc: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, float]]:
    """(first word, containment) of the blocks of template i around ``places``, the best of each overlap."""
    own, least = index.numbers[i], index.least[i]
    n = len(own)
    if index.templates[i].phrase:
        for shift in np.flatnonzero(own == doc[places[0]]) if len(places) else ():
            starts = places - shift
            starts = starts[(starts >= 0) & (starts + n <= len(doc))]
            for start in starts[(doc[starts[:, None] + np.arange(n)] == own).all(axis=1)].tolist():
                yield start, 1.0
        return
    distinct, needed = np.unique(own, return_counts=True)
    end, best = -1, None
    for place in places.tolist():
        lo, hi = max(0, place - n + 1, end - n + 1 if best else 0), min(len(doc), place + n)
        near = doc[lo:hi]
        if np.isin(near, distinct).sum() < least:  # positional filter: too few words can follow
            continue
        held = np.concatenate((np.zeros((len(distinct), 1), int), (near == distinct[:, None]).cumsum(axis=1)), axis=1)
        size = min(n, len(near))
        overlap = np.minimum(held[:, size:] - held[:, :-size], needed[:, None]).sum(axis=0)
        top = int(overlap.argmax())
        if overlap[top] < least:
            continue
        found = (lo + top, float(overlap[top] / n))
        if best and found[0] < best[0] + n:
            best = max(best, found, key=lambda b: (b[1], -b[0]))
        else:
            if best:
                yield best
            best = found
        end = place
    if best:
        yield best


def _notices(index: _Index, doc: np.ndarray) -> list[dict]:
    found = []
    held = np.flatnonzero(doc >= 0)
    by_template: dict[int, list[np.ndarray]] = {}
    for word in np.unique(doc[held]).tolist():
        for i in index.prefixes[word]:
            by_template.setdefault(i, []).append(held[doc[held] == word])
    for i, places in by_template.items():
        template = index.templates[i]
        for start, containment in _blocks(index, i, doc, np.sort(np.concatenate(places))):
            found.append({"template": i, "label": template.label, "first_word": start, "containment": containment})
    return sorted(found, key=lambda m: (m["first_word"], m["template"]))


def find_licenses(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES,
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs(text, ...)`` with ``n_words`` and ``licenses``: (template, label, first_word, containment).

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    A-Z lower-cased, numbered from 0.  ``template`` is the place in
    ``templates``.  Every place of a phrase is listed; of overlapping blocks of
    one notice the best.  Null and empty texts have no words.
    """
    docs = docs.drop("n_words", "licenses")
    shared = docs.sparkSession.sparkContext.broadcast(_index(docs, templates, min_containment))
    kind = pa.list_(pa.struct([("template", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()),
                               ("containment", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            texts, sizes, notices = tx.utf8_texts(batch.column("text")), [], []
            for lo, hi in tx.chunks(list(map(len, texts))):
                data, starts = tx.joined(texts[lo:hi])
                at, _, hashes = tx.words(data, tx.ALPHANUMERIC)
                ends = np.searchsorted(at, starts)
                numbers = _numbers(index.words, hashes)
                sizes.append(np.diff(ends))
                notices += [_notices(index, numbers[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])), pa.array(notices, kind)],
                [*batch.schema.names, "n_words", "licenses"])

    return docs.mapInArrow(scan, tx.schema_of(
        docs, "n_words long",
        "licenses array<struct<template: int, label: string, first_word: bigint, containment: double>>"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every document.

    The base columns count the places of ``PHRASES``; labels and score cover the notices too.
    """
    found = find_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    base = F.filter("licenses", lambda m: m["template"] < len(PHRASES))
    places = F.transform("base", lambda m: m["first_word"])

    def labels(column: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda m: m["label"]))), ",")

    return found.select("doc_id", "n_words", "licenses", base.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels("base").alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["containment"])), F.lit(0.0)).alias("score"))
