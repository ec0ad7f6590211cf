"""Document fingerprints by consistent weighted sampling.

A document is a set of weighted terms: its five-word shingles and how often
each occurs.  Every sample draws gamma and uniform variables that depend on the
term alone and keeps the term with the smallest value, so two documents agree
in a sample with the probability of their generalised Jaccard similarity (the
sum of the smaller weights over the sum of the larger ones).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm import text as tx
from cobasket.sources.tables import read_table

SHINGLE_WORDS = 5
SAMPLES = 64
#: Rows of each table of random variables.  A term takes its gamma, gamma and
#: uniform variables from three rows, so few terms have more than one in common.
TABLE_ROWS = 1 << 12
BLOCK_TERMS = 1 << 11


@cache
def _variables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(r, log c, beta) of consistent weighted sampling, the same in every task."""
    random = np.random.default_rng(20100830)
    size = (TABLE_ROWS, SAMPLES)
    return (random.gamma(2, size=size).astype(np.float32), np.log(random.gamma(2, size=size)).astype(np.float32),
            random.random(size=size).astype(np.float32))


def weighted_terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hash, count) of each distinct shingle; a shorter text is one shingle, one without words has none."""
    data, _ = tx.joined([text])
    words = tx.words(data, tx.BLANK_SEPARATED)[2]
    return np.unique(tx.shingle_hashes(words, max(1, min(SHINGLE_WORDS, len(words)))), return_counts=True)


def fingerprint(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """16 bits for each sample; all zero without terms."""
    least, kept = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    r, log_c, beta = _variables()
    sample = np.arange(SAMPLES)
    for at in range(0, len(terms), BLOCK_TERMS):
        own = terms[at:at + BLOCK_TERMS]
        rows = [((own >> np.uint64(s)) % np.uint64(TABLE_ROWS)).astype(np.int64) for s in (0, 20, 40)]
        gamma, shift = r[rows[0]], beta[rows[2]]
        log_weight = np.log(weights[at:at + BLOCK_TERMS]).astype(np.float32)[:, None]
        step = np.floor(log_weight / gamma + shift)
        value = log_c[rows[1]] + gamma * (shift - step - 1)
        first = value.argmin(axis=0)
        lower = value[first, sample] < least
        least = np.where(lower, value[first, sample], least)
        kept = np.where(lower, tx.mix(own[first] ^ tx.mix(step[first, sample].astype(np.int64).view(np.uint64))), kept)
    return (kept >> np.uint64(48)).astype(">u2")


def _hex(samples: np.ndarray) -> str:
    return samples.tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: an estimate of the generalised Jaccard similarity."""
    return float((a == b).mean())


def with_fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, four hex digits per sample; null counts as empty."""
    docs = docs.drop("fingerprint")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hex(fingerprint(*weighted_terms(t))) for t in tx.utf8_texts(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())],
                                             [*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(sample, tx.schema_of(docs, "fingerprint string"))


def in_reading_order(docs: DataFrame) -> DataFrame:
    """(guest, doc_id, text) dealt out so that each row finds the next one in its own task.

    The order is by descending doc_id, rows without one last, equal ids by
    their text.  A task holds one range of ids in that order and, as a guest at
    its end, the first row of the next range; the last range gets the first row
    of all.  doc_id has to be a number.  Only the bounds and the first row of
    each range pass through the driver.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.where("doc_id is not null").approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<double>")
    part = F.when(F.col("doc_id").isNull(), len(set(cuts))).otherwise(
        F.size(F.filter(bounds, lambda b: b > F.col("doc_id"))))
    keyed = tx.with_row_key(docs.select("doc_id", "text")).withColumn("_part", part)
    order = F.struct(F.col("doc_id").isNull(), -F.col("doc_id"), "_text_key", "_id_key")
    firsts = [(r["_part"], r["f"]["_id_key"], r["f"]["_text_key"]) for r in
              keyed.groupBy("_part").agg(F.min(order).alias("f")).orderBy("_part").collect()]
    guests = spark.createDataFrame([(firsts[i - 1][0], *keys) for i, (_, *keys) in enumerate(firsts)],
                                   "_host int, _id_key long, _text_key long")
    hosts = guests.groupBy("_id_key", "_text_key").agg(F.collect_list("_host").alias("_hosts"))
    places = F.concat(F.array(F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest"))), F.transform(
        F.coalesce("_hosts", F.array().cast("array<int>")), lambda h: F.struct(h.alias("part"), F.lit(True).alias("guest"))))
    return (keyed.join(F.broadcast(hosts), ["_id_key", "_text_key"], "left")
            .withColumn("_place", F.explode(places))
            .select("_place.part", "_place.guest", "doc_id", "text", "_text_key")
            .repartitionById(n, F.col("part").cast("int"))
            .sortWithinPartitions("guest", F.col("doc_id").desc_nulls_last(), "_text_key")
            .select("guest", "doc_id", "text"))


def _compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row but guests: its fingerprint, that of its edited text, and how near they and the next row's are."""
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held = None
    for batch in batches:
        out: list[list] = [[] for _ in names]
        ids = batch.column("doc_id")
        for guest, doc_id, text in zip(batch.column("guest").to_pylist(), ids.to_pylist(), batch.column("text").to_pylist()):
            text = text or ""
            own = fingerprint(*weighted_terms(text.encode()))
            if held is not None:
                last_id, last, samples = held
                cut = len(last) // 3
                edited = last[:len(last) - cut] + text[:cut]
                changed = fingerprint(*weighted_terms(edited.encode()))
                for column, value in zip(out, (last_id, len(last), edited, _hex(samples), _hex(changed),
                                               likeness(samples, changed), likeness(samples, own))):
                    column.append(value)
            if guest:
                held = None
                break
            held = (doc_id, text, own)
        types = [ids.type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names)
        if held is None:
            break


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: one row for each row of ``docs(doc_id, text)``.

    ``edited`` is the text with its last third replaced by as many characters
    from the start of the next document, or all it has.  ``near_edited`` and
    ``near_next`` compare the fingerprint with that of the edited text and that
    of the next document.  Null counts as empty; a single row is its own next.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_reading_order(docs).mapInArrow(_compare_with_next, (
        f"doc_id {kind}, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)."""
    found = compare_with_edits(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
