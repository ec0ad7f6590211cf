"""Finding benchmark passages in training documents by greedy string tiling.

Seeds are runs of ``MIN_WORDS`` words that a document shares with a benchmark
item, found by comparing running Karp-Rabin hashes.  For each pair with a seed,
the longest common passage whose words are still free is marked again and
again; the share of the item's words marked in the end is its coverage.  The
order of the passages doesn't matter, so a shuffled item is caught as well.

Documents are never shuffled.  The benchmark is handed to the tasks in blocks
of about ``BLOCK_BYTES``; a larger benchmark means more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm import text as tx
from cobasket.sources.tables import read_table

MIN_WORDS = 5
MIN_COVERAGE = 0.8
BLOCK_BYTES = 16 << 20
_FILTER_BITS = np.uint64((1 << 22) - 1)
#: Scripts written without spaces: Thai and Lao, Burmese, Khmer, Tai and Javanese letters, Chinese, Japanese.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF),
             (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0x3005, 0x3007), (0x3040, 0x312F), (0x31F0, 0x31FF),
             (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F),
             (0x20000, 0x323AF)]
_SEPARATING = {"Pc", "Pd", "Pe", "Pf", "Pi", "Po", "Ps", "Sc", "Sk", "Sm", "So", "Zl", "Zp", "Zs", "Cc"}
_SEPARATOR, _SINGLE = 1, 2


@cache
def _kinds() -> np.ndarray:
    """By code point: whether a character separates words, is a word of its own, or neither (0)."""
    kinds = np.zeros(0x110000, np.uint8)
    for first, last in _UNSPACED:
        kinds[first:last + 1] = _SINGLE
    # beyond these planes there are only ideographs, tags and private characters
    kinds[[c for c in range(128, 0x20000) if category(chr(c)) in _SEPARATING]] = _SEPARATOR
    return kinds


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word of a buffer that ends in a line feed."""
    mapped = tx.ALPHANUMERIC[data]
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
    code = data[lead].astype(np.int64) & (0x7F >> size)
    for k in (1, 2, 3):
        follows = data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 0x3F
        code = np.where(k < size, code << 6 | follows, code)
    kind = _kinds()[np.minimum(code, 0x10FFFF)]
    apart = kind == _SEPARATOR
    mapped[np.minimum(tx.ranges(lead[apart], size[apart]), len(data) - 1)] = 0
    inside = mapped != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    single = kind == _SINGLE
    for at in (lead[single], np.minimum(lead[single] + size[single], len(data) - 1)):
        begins[at] = inside[at]
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside)))
    return starts, tx.span_hashes(tx.BYTE_VALUES[mapped[inside]], lengths)


@dataclass
class Block:
    """Some benchmark items: word hashes per item, and where each seed stands in them."""
    items: list
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_items: np.ndarray
    seen: np.ndarray


def _block(rows: pa.Table) -> Block:
    data, starts = tx.joined(tx.utf8_texts(rows["text"].combine_chunks()))
    at, hashes = word_hashes(data)
    words = np.split(hashes, np.searchsorted(at, starts[1:-1])) if len(rows) else []
    per_item = [np.unique(tx.shingle_hashes(w, MIN_WORDS)) for w in words]
    seeds = np.concatenate([np.zeros(0, np.uint64), *per_item])
    owners = np.repeat(np.arange(len(words)), list(map(len, per_item)))
    order = np.argsort(seeds, kind="stable")
    seen = np.zeros(int(_FILTER_BITS) + 1, bool)
    seen[(seeds & _FILTER_BITS).astype(np.int64)] = True
    return Block(rows["item_id"].to_pylist(), words, seeds[order], owners[order], seen)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The distinct items of ``benchmark(item_id, text)`` in blocks that fit a task's memory."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes)
    for i in range(n):
        yield _block(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).toArrow())


def tile(item: np.ndarray, doc: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start in item, start in doc, words) of the tiles, longest first.

    Tiles share no word on either side.  Among equally long ones the first in
    the item goes first, then the first in the document.
    """
    seeds = tx.shingle_hashes(item, min_words)
    order = np.argsort(seeds, kind="stable")
    found = tx.shingle_hashes(doc, min_words)
    lo, hi = (np.searchsorted(seeds[order], found, side) for side in ("left", "right"))
    in_doc = np.repeat(np.arange(len(found)), hi - lo)
    in_item = order[tx.ranges(lo, hi - lo)]
    by_diagonal = np.lexsort((in_item, in_doc - in_item))
    i, j = in_item[by_diagonal], in_doc[by_diagonal]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(i)), bool), (np.diff(i) != 1) | (np.diff(j) != 1))))
    size = np.diff(np.append(first, len(i))) + min_words - 1
    i, j = i[first], j[first]
    free_item, free_doc, tiles = np.ones(len(item), bool), np.ones(len(doc), bool), []
    while len(i):
        k = np.lexsort((j, i, -size))[0]
        a, b, n = int(i[k]), int(j[k]), int(size[k])
        if free_item[a:a + n].all() and free_doc[b:b + n].all():
            tiles.append((a, b, n))
            free_item[a:a + n] = free_doc[b:b + n] = False
            touched = ((i < a + n) & (i + size > a)) | ((j < b + n) & (j + size > b))
        else:
            touched = np.arange(len(i)) == k
        cut = [(x + s, y + s, e - s) for x, y, m in zip(i[touched], j[touched], size[touched])
               for s, e in _free_runs(free_item[x:x + m] & free_doc[y:y + m]) if e - s >= min_words]
        rest = np.array(cut, np.int64).reshape(-1, 3).T
        i, j, size = (np.concatenate((old[~touched], new)) for old, new in zip((i, j, size), rest))
    return tiles


def _free_runs(free: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], free, [False])).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _matches(block: Block, texts: list[bytes], min_coverage: float) -> Iterator[tuple[int, int, float, list]]:
    """(row of the text, number of the item, coverage, tiles) of each covered item."""
    for lo, hi in tx.chunks(list(map(len, texts))):
        data, starts = tx.joined(texts[lo:hi])
        at, hashes = word_hashes(data)
        ends = np.searchsorted(at, starts)
        seeds = tx.shingle_hashes(hashes, MIN_WORDS)
        hit = np.flatnonzero(block.seen[(seeds & _FILTER_BITS).astype(np.int64)])
        left, right = (np.searchsorted(block.seeds, seeds[hit], side) for side in ("left", "right"))
        row = np.repeat(np.searchsorted(ends, hit, "right") - 1, right - left)
        item = block.seed_items[tx.ranges(left, right - left)]
        for r, k in np.unique(np.stack([row, item], axis=1), axis=0).tolist():
            tiles = tile(block.words[k], hashes[ends[r]:ends[r + 1]])
            coverage = sum(n for _, _, n in tiles) / len(block.words[k])
            if coverage >= min_coverage:
                yield lo + r, k, coverage, tiles


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for every item of which a document holds enough.

    Words are runs of letters and digits, compared with A-Z lower-cased; in
    scripts written without spaces, such as Chinese or Thai, each character is one.
    ``tiles`` lists the common passages by their first word in the item and in
    the document and their number of words.  Items of fewer than ``MIN_WORDS``
    words can't be told from chance and are never reported; null texts match
    nothing.
    """
    types = {c: t[c].dataType.simpleString() for t, c in ((docs.schema, "doc_id"), (benchmark.schema, "item_id"))}
    schema = (f"doc_id {types['doc_id']}, item_id {types['item_id']}, coverage double, "
              "tiles array<struct<item_word: int, doc_word: int, words: int>>")
    tile_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("item_word", "doc_word", "words")]))
    context, found = docs.sparkSession.sparkContext, []
    for block in benchmark_blocks(benchmark):
        shared = context.broadcast(block)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(_matches(shared.value, tx.utf8_texts(batch.column("text")), min_coverage))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                    pa.array([shared.value.items[r[1]] for r in rows]).cast(item_type),
                    pa.array([r[2] for r in rows], pa.float64()),
                    pa.array([[dict(zip(("item_word", "doc_word", "words"), t)) for t in r[3]] for r in rows], tile_type),
                ], ["doc_id", "item_id", "coverage", "tiles"])

        item_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
        found.append(docs.select("doc_id", "text").mapInArrow(match, schema))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item up to ``min_coverage``."""
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for row, *_ in _matches(shared.value, tx.utf8_texts(batch.column("text")), min_coverage):
                    keep[row] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for the benchmark items found in the documents."""
    return benchmark_matches(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                             read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
