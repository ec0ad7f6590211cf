import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cobasket.llm import byte_bpe, simhash


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "some text", None), (2, "12 + 3", None), (3, None, None), (4, "", None), (5, "1\n中", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identified_language(spark, docs, "").collect()) == [1, 5]


@pytest.fixture(scope="module")
def small_corpus(spark, tmp_path_factory):
    """Documents made up for the test: ten unlike ones and some that a stage has to drop or to shorten."""
    rng = random.Random(9)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))

    item, line = prose(40), "This line stands in many of the documents"
    texts = {i: prose(60) for i in range(10)}
    texts |= {20: texts[3], 30: "123 456", 31: None, 40: f"{prose(20)} {item} {prose(20)}"}
    texts |= {i: f"{line}\n{prose(60)}" for i in (50, 51, 52)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, line


def test_pipeline_keeps_clean_documents_and_encodes_them(spark, small_corpus):
    folder, texts, line = small_corpus
    found = corpus_pipeline.run(spark, folder)
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(found, byte_bpe.read_ranks()).collect()}
    copies = {3, 20} & set(decoded)
    assert len(copies) == 1
    assert set(decoded) - copies == ({*range(10), 50, 51, 52} - {3})
    assert all(decoded[i] == texts[i] for i in range(10) if i != 3)
    # the common line stays where it stands last
    assert [line in decoded[i] for i in (50, 51, 52)] == [False, False, True]


def test_stages_keep_the_columns_of_documents(spark, small_corpus):
    docs = spark.read.parquet(f"{small_corpus[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_corpus[0]).columns == docs.columns


def test_one_document_of_each_group_of_near_copies_stays(spark):
    texts = ["one two three four five six", "ONE two three four five six", None, "", "other words stand in this text", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()}
    assert [len(kept & group) for group in ({0, 1}, {2, 3, 5}, {4})] == [1, 1, 1]
    assert simhash.drop_near_duplicates(docs.where(F.lit(False))).count() == 0
