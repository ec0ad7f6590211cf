"""Aligning the tokens of two tokenizers over the same bytes.

Both token sequences cut one text, so each is known by the byte offsets where
its tokens end.  Merging the two sorted lists of ends shows which tokens
overlap, and an end that stands in both closes a group.  The merge is cut into
pieces of equal work: a binary search along each diagonal of the merge grid
finds how many ends of either list come before it.  Pieces know nothing of each
other; groups that run over a border close when the pieces are put in a row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.llm import byte_bpe
from cobasket.llm import text as tx
from cobasket.operators.mining import reliable_checkpoint
from cobasket.session import fresh_output_dir
from cobasket.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CHUNK_BYTES = 3 << 20
#: Ends that one piece of a merge takes in.
PIECE_ENDS = 1 << 16
#: Id pairs that are counted apart from the rest; no other holds more than this part of all rows.
FREQUENT_PAIRS = 100_000
LINKS = "array<struct<a: int, b: int, times: int>>"


@dataclass
class PieceModel:
    """A sentencepiece model and the bytes of its pieces: ``data[starts[i]:starts[i + 1]]`` for id i."""
    proto: bytes
    data: np.ndarray
    starts: np.ndarray

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, number of ids of each text)."""
        if not hasattr(self, "_model"):
            self._model = sentencepiece.SentencePieceProcessor(model_proto=self.proto)
        ids = self._model.encode([t.decode() for t in texts], num_threads=1)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int64, counts.sum()), counts

    def __getstate__(self) -> dict:
        return {"proto": self.proto, "data": self.data, "starts": self.starts}


def read_pieces(path: str | None = None) -> PieceModel:
    """Read a sentencepiece model; by default the one in $TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    pieces = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(model.get_piece_size())]
    return PieceModel(model.serialized_model_proto(), np.frombuffer(b"".join(pieces), np.uint8),
                      np.concatenate(([0], np.cumsum(list(map(len, pieces))))))


def merge_borders(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b`` are among the first 0, piece, 2 piece, ... of both merged; ``a`` goes first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        further = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(further, middle + 1, low), np.where(open_ & ~further, middle, high)
    return low, diagonal - low


def merge_piece(a: np.ndarray, b: np.ndarray, a_range: tuple[int, int], b_range: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """(a token, b token) of each overlap that ends in this piece, and the tokens before each common end."""
    (a0, a1), (b0, b1) = a_range, b_range
    ends = np.concatenate((a[a0:a1], b[b0:b1]))
    order = np.argsort(ends, kind="stable")
    from_a = order < a1 - a0
    ends = ends[order]
    before = max(a[a0 - 1] if a0 else 0, b[b0 - 1] if b0 else 0)
    new = ends > np.concatenate(([before], ends[:-1]))
    a_at = a0 + np.cumsum(from_a) - from_a
    b_at = b0 + np.cumsum(~from_a) - ~from_a
    return a_at[new], b_at[new], a_at[~new], b_at[~new] + 1


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, ...]:
    """Overlapping tokens and common ends of two token sequences over the same bytes.

    ``a`` and ``b`` hold the ends of the tokens, ascending, of which the last
    is the same.  Returns (a token, b token) of all overlaps in order, and how
    many tokens of a and of b each common end has before it.
    """
    if not len(a):
        return (np.zeros(0, np.int64),) * 4
    a_cut, b_cut = merge_borders(a, b, piece)
    pieces = [merge_piece(a, b, a_range, b_range) for a_range, b_range in
              zip(zip(a_cut[:-1], a_cut[1:]), zip(b_cut[:-1], b_cut[1:]))]
    return tuple(np.concatenate(part) for part in zip(*pieces))


def _spells(vocabulary: PieceModel, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text join to its bytes in ``data``."""
    lengths = vocabulary.starts[ids + 1] - vocabulary.starts[ids]
    ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
    same = np.diff(ends) == sizes
    kept = np.repeat(same, counts)
    equal = vocabulary.data[tx.ranges(vocabulary.starts[ids[kept]], lengths[kept])] == data[np.repeat(same, sizes)]
    texts = np.flatnonzero(same)
    if len(texts):
        same[texts] = np.logical_and.reduceat(equal, np.cumsum(sizes[texts]) - sizes[texts])
    return same


@cache
def _written_ids(n_a: int, n_b: int) -> list[str]:
    """Each id and what follows it: twice an id of a, then, behind those, twice one of b; odd for the last in a group."""
    return [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for i in range(n) for mark in marks]


def align_texts(a: byte_bpe.Vocabulary, b: PieceModel, texts: list[bytes]) -> pa.RecordBatch:
    """One row for each text: n_a, n_b, n_groups, n_links, groups and links; see :func:`align`."""
    lead = [b" " + t if t else b"" for t in texts]
    sizes = np.fromiter(map(len, lead), np.int64, len(lead))
    some = np.flatnonzero(sizes)
    data = np.frombuffer(b"".join(lead), np.uint8)
    a_ids, a_counts = byte_bpe.encode_texts(a, [lead[i] for i in some])
    b_ids, b_counts = b.encode([texts[i] for i in some])
    same = _spells(b, b_ids, b_counts, data, sizes[some])  # tokens of a are pieces of the bytes themselves
    a_ids, b_ids = a_ids[np.repeat(same, a_counts)].astype(np.int64), b_ids[np.repeat(same, b_counts)]
    some, a_counts, b_counts = some[same], a_counts[same], b_counts[same]
    a_token, b_token, a_cut, b_cut = overlaps(
        np.cumsum(a.starts[a_ids + 1] - a.starts[a_ids]), np.cumsum(b.starts[b_ids + 1] - b.starts[b_ids]))

    n_a, n_b = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    n_a[some], n_b[some] = a_counts, b_counts
    owner = np.repeat(some, a_counts)
    n_links = np.bincount(owner[a_token], minlength=len(texts))
    n_groups = np.bincount(owner[a_cut - 1], minlength=len(texts))

    a_last, b_last = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
    a_last[a_cut - 1], b_last[b_cut - 1] = True, True
    # a token of a stands after the b tokens of earlier groups, one of b after the a tokens of its own group too
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    entry = np.empty(len(a_ids) + len(b_ids), np.int64)
    entry[np.arange(len(a_ids)) + np.concatenate(([0], b_cut))[a_group]] = 2 * a_ids + a_last
    entry[np.arange(len(b_ids)) + np.append(a_cut, 0)[b_group]] = 2 * (len(a.starts) + b_ids) + b_last
    written = _written_ids(len(a.starts), len(b.starts)).__getitem__
    ends = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
    groups = ["".join(map(written, entry[lo:hi].tolist()))[:-1] for lo, hi in zip(ends[:-1], ends[1:])]

    n_pieces, n_tokens = len(b.starts), len(a.starts)
    link, times = np.unique((owner[a_token] * n_tokens + a_ids[a_token]) * n_pieces + b_ids[b_token], return_counts=True)
    rest, b_id = np.divmod(link, n_pieces)
    link_owner, a_id = np.divmod(rest, n_tokens)
    offsets = np.searchsorted(link_owner, np.arange(len(texts) + 1))
    links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(v, pa.int32()) for v in (a_id, b_id, times)], ["a", "b", "times"]))
    return pa.RecordBatch.from_arrays(
        [*(pa.array(v, pa.int64()) for v in (n_a, n_b, n_groups, n_links)), pa.array(groups, pa.string()), links],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


ADDED = ("n_a", "n_b", "n_groups", "n_links", "groups", "links")


def align(docs: DataFrame, a: byte_bpe.Vocabulary, b: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of the tokens that byte-level BPE (a) and sentencepiece (b) make of each text.

    Both tokenizers read the whole text with a space in front.  ``n_a`` and
    ``n_b`` count its tokens.  ``groups`` lists the smallest groups of tokens
    that cover the same bytes, as ids: ``a1,a2|b1;a3|b2,b3``.  ``n_links``
    counts the overlaps of a token of a with one of b, and ``links`` says how
    often each pair of ids overlaps.

    A null or empty text has no tokens, nor has one that sentencepiece changes,
    as it reads some characters as others.  Columns of ``docs`` named like the
    new ones are replaced.
    """
    docs = docs.drop(*ADDED)
    shared = docs.sparkSession.sparkContext.broadcast((a, b))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = tx.utf8_texts(batch.column(text))
            for lo, hi in tx.chunks(list(map(len, texts)), CHUNK_BYTES):
                part = batch.slice(lo, hi - lo)
                found = align_texts(*shared.value, texts[lo:hi])
                yield pa.RecordBatch.from_arrays([*part.columns, *found.columns], [*part.schema.names, *ADDED])

    return docs.mapInArrow(align_batches, tx.schema_of(
        docs, "n_a long", "n_b long", "n_groups long", "n_links long", "groups string", f"links {LINKS}"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): in how many rows of ``aligned`` two ids overlap, and whether no id of b has more with a."""
    pairs = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("n"))
    return pairs.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def score_links(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` without links, with how usual they are in all of it.

    ``count_sum`` adds up, over the links of a text, the number of texts that
    hold such a link.  ``n_best`` counts the links whose id of b is the most
    usual one (or one of them) for their id of a.
    """
    folder = fresh_output_dir(aligned.sparkSession, "token_alignment")
    aligned.drop("count_sum", "n_best").withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = aligned.sparkSession.read.parquet(folder)
    counts = reliable_checkpoint(link_counts(stored))
    rows = counts.agg(F.sum("n")).first()[0] or 0
    # at most frequent_pairs pairs can hold this part of all rows each
    frequent = F.col("n") * frequent_pairs > rows
    links = stored.select("_row", F.explode("links").alias("l")).select("_row", "l.*")
    looked_up = links.join(F.broadcast(counts.where(frequent)), ["a", "b"], "left")
    columns = ["_row", "times", "n", "best"]
    known = looked_up.where("n IS NOT NULL").select(*columns)
    others = looked_up.where("n IS NULL").drop("n", "best").join(counts.where(~frequent), ["a", "b"]).select(*columns)
    scores = known.unionByName(others).groupBy("_row").agg(
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
    return (stored.drop("links").join(scores, "_row", "left").drop("_row")
            .fillna(0, ["count_sum", "n_best"]))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    aligned = align(docs, byte_bpe.read_ranks(), read_pieces()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256"))
    return score_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
