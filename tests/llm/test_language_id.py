import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cobasket.llm import language_id
from cobasket.llm.language_id import document_languages, identify, train


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder).where("held_out and lang_pred != 'und'")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("lost", None), ("", "de")]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"]
    texts = ["the cat", "DIE KATZE UND", None, "", "12 ?! ½", "the dog " * 200_000, "the cat"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, model).collect()}
    assert [found[i][0] for i in range(7)] == ["en", "de", "und", "und", "und", "en", "en"]
    assert all(0 <= s <= 1 for _, s in found.values())
    assert found[0] == found[6]


def test_without_training_rows_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = train(spark.createDataFrame([], "text string, lang string"))
    assert [tuple(r)[2:] for r in identify(docs, model).collect()] == [("und", 0.0)]
    assert identify(docs.limit(0), model).count() == 0


def test_too_many_languages_are_refused(spark):
    rows = spark.range(8_001).select(F.lit("x").alias("text"), F.col("id").cast("string").alias("lang"))
    with pytest.raises(ValueError, match="more than"):
        train(rows)


def test_scores_equal_a_plain_naive_bayes(spark):
    rng = random.Random(4)
    rows = [("".join(rng.choices(letters, k=rng.randint(5, 60))), lang)
            for lang, letters in (("x", "abcd "), ("y", "cdef "), ("z", "aceé ")) for _ in range(15 + 5 * (lang == "x"))]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))

    def grams(text):
        found = language_id._ngram_buckets([text])[0].ravel().tolist()
        return [g for g in found if g < language_id.BUCKETS]

    counts = {lang: Counter(g for t, own in rows if own == lang for g in grams(t)) for lang in "xyz"}
    texts = ["".join(rng.choices("abcdefé ", k=rng.randint(1, 30))) + "a" for _ in range(60)]
    found = language_id.identify(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    for row in found:
        scores = {}
        for lang, known in counts.items():
            total = sum(known.values()) + language_id.SMOOTHING * language_id.BUCKETS
            scores[lang] = math.log(sum(own == lang for _, own in rows) / len(rows)) + sum(
                math.log((known[g] + language_id.SMOOTHING) / total) for g in grams(row.text))
        best = max(scores.values())
        assert scores[row.lang_pred] == pytest.approx(best)
        assert row.score == pytest.approx(1 / sum(math.exp(v - best) for v in scores.values()))
