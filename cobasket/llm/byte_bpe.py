"""Byte-level BPE encoding and decoding by replaying merges over a whole vocabulary of words.

A task splits its texts into pieces, keeps each distinct piece once and builds
an inverted index from token pair (named by the rank of its merge) to the
positions in the pieces where it stands.  Merges are applied in rank order to
all positions at once, and only the pairs next to a merged position are looked
up again.  The ids of the pieces are then copied to every place they came from.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm import text as tx
from cobasket.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
CHUNK_BYTES = 6 << 20
NONE = np.iinfo(np.int32).max
OTHER, LETTER, NUMBER, SPACE = range(4)
#: The endings that stay with an apostrophe: 's 't 'm 'd 're 've 'll.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@dataclass
class Vocabulary:
    """A rank file as arrays: ``data[starts[i]:starts[i + 1]]`` are the bytes of token i."""
    data: np.ndarray
    starts: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    piece_hashes: np.ndarray
    piece_ids: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair of neighbours merges into, or NONE."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NONE).astype(np.int32)


def read_ranks(path: str | None = None) -> Vocabulary:
    """Read a rank file (a base64 token and its id per line); by default the one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    pairs = {(ids[t[:k]] << 32 | ids[t[k:]]): i for t, i in ids.items() for k in range(1, len(t))
             if t[:k] in ids and t[k:] in ids}
    keys = np.array(sorted(pairs), np.int64)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    data = np.frombuffer(b"".join(tokens), np.uint8)
    used = np.flatnonzero(sizes)
    hashes = tx.span_hashes(tx.BYTE_VALUES[data], sizes[used])
    order = np.argsort(hashes)
    return Vocabulary(data, np.concatenate(([0], np.cumsum(sizes))),
                      np.array([ids[bytes([b])] for b in range(256)], np.int32),
                      keys, np.array([pairs[k] for k in keys.tolist()], np.int32),
                      hashes[order], used[order].astype(np.int32))


@cache
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    for name, value in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        found = "".join(regex.findall(f"{name}+", every))
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = value
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the split pattern starts a piece, in texts laid end to end as code points.

    Pieces are runs of letters, of numbers or of other characters, each with one
    space before it if there is one; an apostrophe with one of ``ENDINGS``; and
    white space, of which the last character before a word stands apart.
    """
    n, kind = len(points), _classes()[points]
    begins = np.zeros(n + 1, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    begins |= first
    runs = np.flatnonzero(begins)
    start, end = runs[:-1], runs[1:]
    before_word = (kind[start] == SPACE) & ~first[end]
    gap = end[before_word]
    begins[gap - 1] = True
    begins[gap[points[gap - 1] == 0x20]] = False
    quote = start[(points[start] == 0x27) & (end == start + 1) & begins[start] & ~first[end]]
    quote = quote[kind[quote + 1] == LETTER]
    run_end = end[np.searchsorted(start, quote + 1)]
    for ending in ENDINGS:
        found = quote + len(ending) < run_end
        found |= quote + len(ending) + 1 == run_end
        for k, letter in enumerate(ending, 1):
            found &= points[np.minimum(quote + k, n - 1)] == ord(letter)
        begins[quote[found] + 1] = False
        begins[(quote[found] + 1 + len(ending))] |= quote[found] + 1 + len(ending) < run_end[found]
    return np.flatnonzero(begins[:n])


def replay_merges(vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all pieces one after the other, number of ids of each piece)."""
    n = len(data)
    piece = np.repeat(np.arange(len(lengths)), lengths)
    token = vocabulary.byte_ids[data]
    after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
    ends = np.cumsum(lengths)
    after[ends - 1] = n
    before[ends - lengths] = -1
    rank = np.full(n + 1, NONE, np.int32)

    def look_up(at: np.ndarray) -> None:
        at = at[after[at] < n]
        rank[at] = vocabulary.ranks(token[at], token[after[at]])

    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def add(at: np.ndarray) -> None:
        at = at[rank[at] != NONE]
        at = at[np.argsort(rank[at])]
        own = rank[at]
        cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
        for r, part in zip(own[np.concatenate(([0], cuts))].tolist() if len(own) else (), np.split(at, cuts)):
            if r not in index:
                index[r] = []
                heapq.heappush(waiting, r)
            index[r].append(part)

    look_up(np.arange(n, dtype=np.int32))
    add(np.arange(n, dtype=np.int32))
    while waiting:
        merge = heapq.heappop(waiting)
        at = np.sort(np.concatenate(index.pop(merge)))
        at = at[(rank[at] == merge) & np.concatenate(([True], at[1:] != at[:-1]))]
        if not len(at):
            continue
        if len(at) > 1:
            follows = at[1:] == after[at[:-1]]
            if follows.any():  # overlapping pairs: every second one, from the left
                chain = np.maximum.accumulate(np.where(np.concatenate(([True], ~follows)), np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - chain) % 2 == 0]
            again = piece[at[1:]] == piece[at[:-1]]
            if again.any() and _makes_earlier_merge(vocabulary, merge, token, before, after, at):
                first = np.concatenate(([True], ~again))
                index[merge] = [at[~first]]
                heapq.heappush(waiting, merge)
                at = at[first]
        gone = after[at]
        beyond = after[gone]
        token[at] = merge
        token[gone] = -1
        rank[gone] = NONE
        rank[at] = NONE
        after[at] = beyond
        inside = beyond < n
        before[beyond[inside]] = at[inside]
        left = before[at]
        left = left[left >= 0]
        rank[left] = NONE
        touched = np.concatenate((at, left))
        look_up(touched)
        add(touched)
    alive = token >= 0
    return token[alive], np.bincount(piece[alive], minlength=len(lengths))


def _makes_earlier_merge(vocabulary, merge, token, before, after, at) -> bool:
    """Whether merging at ``at`` makes a pair that ranks before ``merge`` itself.

    Such a pair goes first, so further places in the same piece have to wait.
    """
    n = len(token)
    new = np.full(len(at), merge, np.int32)
    left, right = before[at], after[after[at]]
    ranks = [vocabulary.ranks(token[left[left >= 0]], new[left >= 0]),
             vocabulary.ranks(new[right < n], token[right[right < n]]), vocabulary.ranks(new[:1], new[:1])]
    return bool((np.concatenate(ranks) < merge).any())


def _same_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                other: np.ndarray, other_starts: np.ndarray, other_lengths: np.ndarray) -> np.ndarray:
    """Whether each span of ``data`` equals its counterpart in ``other``; spans are not empty."""
    same = lengths == other_lengths
    sizes = lengths[same]
    if len(sizes):
        equal = data[tx.ranges(starts[same], sizes)] == other[tx.ranges(other_starts[same], sizes)]
        same[same] = np.logical_and.reduceat(equal, np.cumsum(sizes) - sizes)
    return same


def encode_texts(vocabulary: Vocabulary, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts one after the other, number of ids of each text)."""
    raw = b"".join(texts)
    data = np.frombuffer(raw, np.uint8)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = np.cumsum(sizes) - sizes
    hashes, starts, lengths = [], [], []
    for lo, hi in tx.chunks(sizes, 1 << 20):
        a, b = text_starts[lo], text_starts[lo] + sizes[lo:hi].sum()
        if a == b:
            continue
        part = data[a:b]
        at = np.flatnonzero((part & 0xC0) != 0x80)
        points = np.frombuffer(raw[a:b].decode().encode("utf-32-le"), np.uint32)
        own = np.unique(text_starts[lo:hi][sizes[lo:hi] > 0] - a)
        begins = at[piece_starts(points, np.searchsorted(at, own))]
        own_lengths = np.diff(np.append(begins, b - a))
        hashes.append(tx.span_hashes(tx.BYTE_VALUES[part], own_lengths))
        starts.append(begins + a)
        lengths.append(own_lengths)
    starts, lengths, pieces = np.concatenate(starts), np.concatenate(lengths), np.concatenate(hashes)
    _, example, place = np.unique(pieces, return_index=True, return_inverse=True)
    other = ~_same_bytes(data, starts, lengths, data, starts[example[place]], lengths[example[place]])
    # a piece that shares its hash with a different one stands for itself
    place[other] = len(example) + np.arange(other.sum())
    example = np.append(example, np.flatnonzero(other))
    known = np.minimum(np.searchsorted(vocabulary.piece_hashes, pieces[example]), len(vocabulary.piece_hashes) - 1)
    token = vocabulary.piece_ids[known]
    token_starts = vocabulary.starts[token]
    whole = _same_bytes(data, starts[example], lengths[example],
                        vocabulary.data, token_starts, vocabulary.starts[token + 1] - token_starts)
    rest = example[~whole]
    ids, counts = replay_merges(vocabulary, data[tx.ranges(starts[rest], lengths[rest])], lengths[rest])
    n_ids = np.ones(len(example), np.int64)
    n_ids[~whole] = counts
    id_starts = np.zeros(len(example), np.int64)
    id_starts[~whole] = np.cumsum(counts) - counts
    id_starts[whole] = len(ids) + np.arange(whole.sum())
    ids = np.concatenate((ids, token[whole]))
    ends = np.concatenate(([0], np.cumsum(n_ids[place])))
    per_text = np.diff(ends[np.searchsorted(starts, np.append(text_starts, len(data)))])
    return ids[tx.ranges(id_starts[place], n_ids[place])], per_text


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text; null counts as empty (no ids)."""
    docs = docs.drop("token_ids")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = tx.utf8_texts(batch.column(text))
            for lo, hi in tx.chunks(list(map(len, texts)), CHUNK_BYTES):
                ids, counts = encode_texts(shared.value, texts[lo:hi])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids, pa.int32()))
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "token_ids"])

    return docs.mapInArrow(encode_batches, tx.schema_of(docs, "token_ids array<int>"))


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``token_ids`` stand for; null counts as no ids."""
    tokens = tokens.drop("decoded")
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        for batch in batches:
            lists = batch.column("token_ids")
            counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            for lo, hi in tx.chunks((4 * counts).tolist(), CHUNK_BYTES):
                ids = lists.slice(lo, hi - lo).flatten().to_numpy()
                sizes = v.starts[ids + 1] - v.starts[ids]
                ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts[lo:hi])))]
                data = v.data[tx.ranges(v.starts[ids], sizes)]
                texts = pa.Array.from_buffers(pa.binary(), hi - lo, [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return tokens.mapInArrow(decode_batches, tx.schema_of(tokens, "decoded binary"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document."""
    vocabulary = read_ranks()
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return decode(encode(docs, vocabulary).drop("text"), vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
