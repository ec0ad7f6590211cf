"""A raw document table made into token ids for language-model training.

Each stage takes what the one before it kept.  ``run`` writes every stage as
Parquet below the session's output folder and reads it again, so a stage never
computes an earlier one anew and the loss of an executor costs its tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from cobasket.session import fresh_output_dir
from cobasket.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go.

    If no document is labelled there is no language to tell, and all texts with letters stay.
    """
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return known.select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that at least three of them share; n_chars follows the text."""
    return (line_dedup.drop_common_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, token_ids) of each document."""
    encoded = byte_bpe.encode(docs, byte_bpe.read_ranks())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", identified_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("benchmark", unseen_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages; returns their token ids."""
    docs = read_table(spark, data_dir, "documents")
    out = fresh_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
