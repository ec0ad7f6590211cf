import os
import random

from pyspark.sql import functions as F

from cobasket.llm import repeated_passages
from cobasket.llm.repeated_passages import remove_repeats


def _plain(texts, n):
    """(removed, spans, kept) of each text, by remembering every string of n bytes."""
    seen, result = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - n + 1):
            if text[i:i + n] in seen:
                gone[i:i + n] = b"\1" * n
            seen.add(text[i:i + n])
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        result.append((sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return result


def _check(spark, rows, n=100, **limit):
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, start string"), n, **limit).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    expected = [(r[0], len((r[1] or "").encode()), *p) for r, p in
                zip(order, _plain([(r[1] or "").encode() for r in order], n))]
    actual = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_passages_edits_and_periods(spark):
    rng = random.Random(12)
    letters = "abcdefgh é\n"
    passages = ["".join(rng.choices(letters, k=rng.randint(90, 900))) for _ in range(12)]
    rows = [(1000, None, "x"), (1001, "", "x"), (None, passages[0], "x"), (1002, "ab" * 700, "x"), (1003, "b" + "ab" * 300, "x"),
            (1004, "z" * 99, "x"), (1005, "z" * 100, "x"), (1006, "z" * 101, "x"), (1007, "y" * 5000, "x")]
    for i in range(160):
        parts = []
        for _ in range(rng.randint(0, 4)):
            text = list(rng.choice(passages))
            for _ in range(rng.choice([0, 0, 1, 3])):
                text[rng.randrange(len(text))] = "#"
            parts += ["".join(text), "".join(rng.choices(letters, k=rng.randint(0, 60)))]
        rows.append((i * 37 % 997, "".join(parts), "x"))
    _check(spark, rows)
    _check(spark, rows[:60], 40)
    _check(spark, rows, anchor_limit=2_000)
    _check(spark, rows, anchor_limit=0)


def test_anchor_at_the_edge_of_a_shared_passage_is_split(spark):
    rng = random.Random(14)
    passage = "".join(rng.choices("abcdefgh ", k=150))
    rows = [(i, "".join(rng.choices("abcdefgh ", k=80)) + passage, "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc long, text string, start string").withColumn("version", F.lit(0))
    marked = repeated_passages._marked(docs, 100, 10_000)
    held = (repeated_passages.compared_rows(repeated_passages._packed_texts(docs), marked, 100).groupBy("anchor")
            .agg(F.sum(F.octet_length("content")).alias("n"), F.count("high").alias("windows")))
    largest = held.agg(F.max("n"), F.max("windows"), F.sum("windows")).first()
    assert (largest[0] or 0) <= 10_000 and largest[1] < 100 < largest[2]
    _check(spark, rows, anchor_limit=10_000)


def test_long_text_in_pieces_and_repeated_rows(spark):
    rng = random.Random(13)
    text = "".join(rng.choices("abcdefgh", k=1_300_000))
    text += text[1_040_000:1_050_000] + text[:500]
    rows = remove_repeats(spark.createDataFrame([(4, text), (4, text), (9, text[5:])], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.n_removed, r.n_spans) for r in sorted(rows)] == [
        (4, 10_500, 1), (4, 10_500, 1), (9, len(text) - 5, 1)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).count() == 0


def test_documents_with_nulls_and_repeated_ids(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = [(r.doc_id, r.text, r.source) for r in docs.collect()]
    _check(spark, rows)
    _check(spark, rows, anchor_limit=0)
