"""Dropping lines that many documents share.

Lines are exploded to (hash, document, position) rows, the documents of each
hash are counted with two-step aggregation (so a line that a third of all
documents hold is never gathered), and each document is put together again
without the positions it loses.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.text import schema_of, utf8_texts, with_row_key
from cobasket.sources.tables import read_table

BLANKS = b" \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: A line in more than this share of the documents is looked up in a broadcast table.  There can be
#: at most 1 / HOT_SHARE such lines for every line of an average document.
HOT_SHARE = 0.01


def _line_rows(min_chars: int):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, positions, hashes = [], [], []
            for row, text in enumerate(utf8_texts(batch.column("text"))):
                for position, line in enumerate(text.split(b"\n")):
                    key = line.strip(BLANKS).lower()
                    if len(key) >= min_chars and len(key.decode()) >= min_chars:
                        rows.append(row)
                        positions.append(position)
                        hashes.append(xxhash.xxh3_128_digest(key))
            owner = batch.select(["doc_id", "_id_key", "_text_key"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*owner.columns, pa.array(positions, pa.int32()), pa.array(hashes, pa.binary())],
                ["doc_id", "_id_key", "_text_key", "position", "line"])
    return explode


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, dropped in zip(batch.column("text").to_pylist(), batch.column("_dropped").to_pylist()):
            lines = (text or "").split("\n")
            gone = set(dropped or ())
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
            n_lines.append(len(lines))
            n_dropped.append(len(gone))
        kept = batch.drop_columns(["text", "_dropped"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], [*kept.schema.names, "text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs(doc_id, text, ...)`` without repeated lines, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without outer blanks, A-Z lower-cased.  A key of
    at least ``min_chars`` characters found in at least ``min_documents``
    documents stays only in the one with the largest doc_id.  Rows that share a
    doc_id count as one document; rows without doc_id count as none and keep
    their lines.  A null or empty text is one empty line and comes back as it is.
    """
    docs = with_row_key(docs.drop("n_lines", "n_dropped"))
    keys = docs.select("doc_id", "_id_key", "_text_key")
    lines = (docs.select(*keys.columns, "text").where("doc_id is not null")
             .mapInArrow(_line_rows(min_chars), schema_of(keys, "position int", "line binary")))
    common = (lines.groupBy("line").agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_documents))
    is_hot = F.col("n") > HOT_SHARE * docs.count()
    hot = common.where(is_hot).select("line", F.col("keeper").alias("hot_keeper"))
    rest = common.where(~is_hot).select(F.col("line").alias("met_by"), "keeper")
    # Rows of hot lines have their answer already; they go by document, so that they don't meet in one task.
    met_by = F.when(F.col("hot_keeper").isNull(), F.col("line")).otherwise(F.col("_id_key").cast("string").cast("binary"))
    dropped = (lines.join(F.broadcast(hot), "line", "left").withColumn("met_by", met_by).join(rest, "met_by", "left")
               .where(F.col("doc_id") != F.coalesce("hot_keeper", "keeper"))
               .groupBy("_id_key", "_text_key").agg(F.collect_set("position").alias("_dropped")))
    whole = docs.join(dropped, ["_id_key", "_text_key"], "left").drop("_id_key", "_text_key")
    return whole.mapInArrow(_without_lines, schema_of(
        whole.drop("text", "_dropped"), "text string", "n_lines long", "n_dropped long"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) of every document after line deduplication."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
