"""Helpers to work on many texts at once as numpy arrays inside a Spark task.

A task joins a few megabytes of texts into one byte buffer and treats words as
(start, end) ranges of it, so the work per character is done by numpy.  Memory
follows the size of a chunk (or of one text, where that is longer).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20

#: Bytes 09-0D and 20 separate words; every other byte belongs to a word, A-Z lower-cased.
BLANK_SEPARATED = np.frombuffer(
    bytes(0 if b in b" \t\n\x0b\x0c\r" else b for b in bytes(range(256)).lower()), np.uint8)
#: Only ASCII letters, digits and all bytes of non-ASCII characters belong to words.
ALPHANUMERIC = np.frombuffer(
    bytes(b if b >= 128 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()), np.uint8)

BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_id_key`` and ``_text_key``, never null: rows agree in both if they are copies."""
    return docs.withColumns({"_id_key": F.xxhash64("doc_id"), "_text_key": F.xxhash64("text")})


def schema_of(df: DataFrame, *added: str) -> str:
    """The columns of ``df`` and some more as a DDL string."""
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields] + list(added))


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null counts as empty."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def chunks(sizes: Sequence[int], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to about ``limit``; a larger row stands alone."""
    lo, total = 0, 0
    for i, size in enumerate(sizes):
        if i > lo and total + size > limit:
            yield lo, i
            lo, total = i, 0
        total += size
    if len(sizes) > lo:
        yield lo, len(sizes)


def joined(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts with a line feed after each, start of each text and the end)."""
    texts = list(texts)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return data, starts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of start, start+1, ... start+count-1 for each pair, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of each word of a buffer that ends in a separator."""
    mapped = table[data]
    inside = mapped != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[:1].any():
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, span_hashes(BYTE_VALUES[mapped[inside]], ends - starts)


def span_hashes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each span of consecutive ``values``; all lengths are at least 1."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    return mix(np.add.reduceat(values * powers[ranges(np.zeros_like(lengths), lengths)], starts))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by the position of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + n]
    return mix(total)
