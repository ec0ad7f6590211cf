"""Removing passages that stand earlier in the corpus, found with suffix arrays.

Two equal strings of ``min_bytes`` bytes hold the same anchor: the run of
``ANCHOR_BYTES`` bytes with the smallest hash, the first of them if there are several.  A document is cut into segments,
each holding the windows (strings of min_bytes bytes) around one anchor, and
segments meet by anchor (two windows of one segment are never equal, as the
anchor stands at another place in them):

* Equal segments are one leaf: all but the first occurrence are repeats.
* The different segments of an anchor go into an enhanced suffix array, whose
  common-prefix intervals of at least min_bytes bytes are the groups of equal
  windows.  A group whose left extension is one other group of the same size
  says nothing new and is joined with it, so each repeat is reported once, as
  long as it is, with all its occurrences.
* An anchor with very many different segments, such as one at the edge of a
  passage that documents quote, would outgrow a task.  Its windows are compared
  one by one instead: they meet by a 128-bit hash, in the order of their places,
  and all but the first are repeats.

The interval tree is cut at min_bytes: what deeper intervals cover, these cover
as well, and each window is listed once instead of once for every length.
Copies are counted out in the task that finds them, so a passage that very many
documents share reaches the task of its anchor once per chunk of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.llm import text as tx
from cobasket.operators.mining import reliable_checkpoint
from cobasket.sources.tables import read_table

MIN_BYTES = 100
ANCHOR_BYTES = 24
#: Windows of a long text that are cut into segments at once, and bytes in one suffix array.
PIECE_WINDOWS = 1 << 20
ARRAY_BYTES = 3 << 20
#: Bytes of different segments up to which an anchor goes into a suffix array.
ANCHOR_LIMIT = 1 << 20
#: The bits of a hash that give way to its position in a chunk of less than 4 MB.
_POSITION = np.uint64((1 << 22) - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as a big-endian number; the end is padded with zeros."""
    wide = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    for k in (1, 2, 4):
        wide = (wide[:-k] << np.uint64(8 * k)) | wide[k:]
    return wide[:len(data)]


def segments(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor hash, content hash) of each segment of ``texts``."""
    span = min_bytes - ANCHOR_BYTES + 1
    data, starts = tx.joined(texts)
    sizes = np.diff(starts) - 1
    long = np.flatnonzero(sizes >= min_bytes)
    if not len(long):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    eight = _eight_bytes(data)
    hashes = tx.mix(eight[:-16] + _BASE * (eight[8:-8] + _BASE * eight[16:]))
    # the position in the low bits makes the first of equal hashes the smallest
    least = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - span + width], least[span - width:])
    windows = sizes[long] - min_bytes + 1
    at = tx.ranges(starts[long], windows)
    owner = np.repeat(long, windows)
    anchor = (least[at] & _POSITION).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))))
    counts = np.diff(np.append(first, len(at)))
    start, end = at[first], at[first] + counts + min_bytes - 1
    powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(data) - 1, _BASE))))
    total = np.concatenate(([np.uint64(0)], np.cumsum(tx.BYTE_VALUES[data] * powers)))
    inverse = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(data) - 1, _INVERSE))))
    content = tx.mix((total[end] - total[start]) * inverse[start] + counts.astype(np.uint64))
    return owner[first], start - starts[owner[first]], counts, hashes[anchor[first]], content


def _segment_rows(min_bytes: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = (batch.column(c).to_numpy() for c in ("doc", "version"))
            pieces = [(row, at, text[at:at + PIECE_WINDOWS + min_bytes - 1])
                      for row, text in enumerate(tx.utf8_texts(batch.column("text")))
                      for at in range(0, max(0, len(text) - min_bytes + 1), PIECE_WINDOWS)]
            for lo, hi in tx.chunks([len(p[2]) for p in pieces]):
                piece, start, counts, anchor, content = segments([p[2] for p in pieces[lo:hi]], min_bytes)
                row = np.array([p[0] for p in pieces[lo:hi]])[piece]
                start = start + np.array([p[1] for p in pieces[lo:hi]])[piece]
                place = np.stack([doc[row], version[row], start])
                order = np.lexsort((*place[::-1], content))
                begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(row)), bool), np.diff(content[order]) != 0)))
                first = np.repeat(order[begins], np.diff(np.append(begins, len(row))))
                copy = np.zeros(len(row), bool)
                copy[order] = (place[:, order] != place[:, first]).any(axis=0)
                # a copy meets no anchor; its own place spreads it over the tasks
                anchor = np.where(copy, tx.mix(content + start.astype(np.uint64) + doc[row].astype(np.uint64)), anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((anchor >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     pa.array(content.view(np.int64), mask=copy), pa.array(doc[row]), pa.array(version[row]),
                     pa.array(start), pa.array(counts.astype(np.int32))],
                    ["anchor", "content", "doc", "version", "start", "windows"])
    return cut


def window_groups(contents: list[bytes], min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(content, start, group) of each window of ``contents``, equal windows in one group.

    Only windows are sorted, eight bytes at a time, and each leaves the array
    once no other begins like it: it is an interval of its own.  Groups are the
    intervals in which neighbours share min_bytes bytes.
    """
    data, starts = tx.joined(contents)
    windows = np.maximum(0, np.diff(starts) - min_bytes)
    owner = np.repeat(np.arange(len(contents)), windows)
    at = tx.ranges(starts[:-1], windows)
    rank = np.unique(_eight_bytes(data), return_inverse=True)[1].astype(np.uint64)
    live, order, known = np.arange(len(at)), rank[at].astype(np.int64), min(8, min_bytes)
    while len(live):
        shared = np.bincount(order)[order] > 1
        live, order = live[shared], order[shared]
        if known >= min_bytes:
            break
        step = min(8, min_bytes - known)
        further = rank[at[live] + known + step - 8]
        order = np.unique(order.astype(np.uint64) << np.uint64(32) | further, return_inverse=True)[1]
        known += step
    alone = np.ones(len(at), bool)
    alone[live] = False
    group = np.empty(len(at), np.int64)
    group[live], group[alone] = order, len(live) + np.arange(alone.sum())
    return owner, at - starts[owner], group


def repeats(contents: list[bytes], places: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """(group, content, start, length, first) of all occurrences of each repeat in ``contents``.

    ``places`` has a row (document, version, start) for each content; first
    marks the occurrence that stands before all others.
    """
    owner, start, group = window_groups(contents, min_bytes)
    size = np.bincount(group) if len(group) else np.zeros(0, np.int64)
    follows = np.concatenate(([False], owner[1:] == owner[:-1]))
    left = np.where(follows, np.concatenate(([0], group[:-1])), -1)
    repeated = size[group] > 1
    at = np.flatnonzero(repeated)
    place = places[owner[at]]
    order = at[np.lexsort((start[at] + place[:, 2], place[:, 1], place[:, 0], group[at]))]
    begins = np.flatnonzero(np.concatenate((np.ones(min(1, len(order)), bool), np.diff(group[order]) != 0)))
    by_group = group[order][begins]
    low, high = np.minimum.reduceat(left[order], begins), np.maximum.reduceat(left[order], begins)
    # diverse on the left: other windows before it, none, or one that stands elsewhere too
    diverse = np.ones(len(size), bool)
    diverse[by_group] = (low != high) | (low < 0) | (size[low] != size[by_group])
    first = np.zeros(len(group), bool)
    first[order[begins]] = True
    heads = np.flatnonzero(repeated & (diverse[group] | ~follows))
    stops = np.flatnonzero(~repeated | diverse[group] | ~follows)
    ends = np.append(stops, len(group))[np.searchsorted(stops, heads, "right")]
    return group[heads], owner[heads], start[heads], ends - heads + min_bytes - 1, first[heads]


def _window_hashes(content: bytes, min_bytes: int) -> bytes:
    return b"".join(blake2b(content[i:i + min_bytes], digest_size=16).digest()
                    for i in range(len(content) - min_bytes + 1))


def _firsts(windows: np.ndarray) -> np.ndarray:
    """The row of the first equal window, for sorted rows (high, low, document, version, start)."""
    begins = np.concatenate((np.ones(min(1, len(windows)), bool), (windows[1:, :2] != windows[:-1, :2]).any(axis=1)))
    return np.maximum.accumulate(np.where(begins, np.arange(len(windows)), 0))


def _repeated_rows(min_bytes: int):
    """Spans of repeats in a partition that is sorted by anchor, window hash and place."""
    def window_spans(places: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(places[:, 0]), pa.array(places[:, 1].astype(np.int32)), pa.array(places[:, 2]),
             pa.array(np.full(len(places), min_bytes))], ["doc", "version", "start", "length"])

    def spans(table: pa.Table) -> pa.RecordBatch:
        places = np.stack([table[c].to_numpy() for c in ("doc", "version", "start")], axis=1)
        distinct = np.concatenate(([True], (places[1:] != places[:-1]).any(axis=1)))  # repeated rows are one document
        table, places = table.filter(pa.array(distinct)), places[distinct]
        _, content, start, length, first = repeats(table["content"].to_pylist(), places, min_bytes)
        content, start, length = content[~first], start[~first], length[~first]
        return pa.RecordBatch.from_arrays(
            [pa.array(places[content, 0]), pa.array(places[content, 1].astype(np.int32)),
             pa.array(places[content, 2] + start), pa.array(length)], ["doc", "version", "start", "length"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, np.zeros((0, 5), np.int64)
        for batch in batches:
            single = batch.filter(batch.column("content").is_null())
            if len(single):
                known = single.filter(single.column("high").is_null())
                yield window_spans(np.stack([known[c].to_numpy() for c in ("doc", "version", "start")], axis=1))
                single = single.filter(single.column("high").is_valid())
                windows = np.concatenate((first, np.stack(
                    [single[c].to_numpy() for c in ("high", "low", "doc", "version", "start")], axis=1)))
                firsts = _firsts(windows)
                yield window_spans(windows[(windows != windows[firsts]).any(axis=1), 2:])
                first = windows[firsts[-1:]]
                batch = batch.filter(batch.column("content").is_valid())
            for at in range(0, batch.num_rows, 5_000):
                part = pa.Table.from_batches([batch.slice(at, 5_000)])
                held = part if held is None else pa.concat_tables([held, part])
                if held["content"].nbytes >= ARRAY_BYTES:  # all but the last anchor are complete
                    anchor = held["anchor"].to_numpy()
                    cut = int(np.searchsorted(anchor, anchor[-1]))
                    if cut:
                        yield spans(held.slice(0, cut))
                        held = held.slice(cut)
        if held is not None and len(held):
            yield spans(held)
    return find


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one: less to shuffle."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = pa.array([packer.compress(t) for t in tx.utf8_texts(batch.column("text"))], pa.binary())
        kept = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*kept.columns, packed], [*kept.schema.names, "_packed"])


def _contents(min_bytes: int):
    def window_rows(contents: list[bytes], places: np.ndarray) -> pa.RecordBatch:
        """The windows of ``contents``; those that stand earlier among them have no hash any more."""
        counts = np.array([len(c) - min_bytes + 1 for c in contents])
        hashes = np.frombuffer(b"".join(_window_hashes(c, min_bytes) for c in contents), np.int64).reshape(-1, 2)
        places = np.repeat(places, counts, axis=0)
        places[:, 2] += tx.ranges(np.zeros_like(counts), counts)
        windows = np.concatenate((hashes, places), axis=1)
        windows = windows[np.lexsort(windows.T[::-1])]
        later = (windows != windows[_firsts(windows)]).any(axis=1)
        high, low, doc, version, start = windows.T
        # a known repeat meets no other window; its own place spreads it over the tasks
        key = np.where(later, tx.mix((high + doc + start).view(np.uint64)).view(np.int64), high)
        return pa.RecordBatch.from_arrays(
            [pa.array((key >> 32).astype(np.int32)), pa.array(high, mask=later), pa.array(low, mask=later),
             pa.array(doc), pa.array(version.astype(np.int32)), pa.array(start), pa.nulls(len(windows), pa.binary())],
            ["anchor", "high", "low", "doc", "version", "start", "content"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                wanted = part.column("wanted")
                rows = pa.array(np.repeat(np.arange(len(part)), wanted.value_lengths().to_numpy()))
                found = wanted.flatten()
                texts = [unpacker.decompress(t) for t in part.column("_packed").to_pylist()]
                starts, counts = (found.field(n).to_pylist() for n in ("start", "windows"))
                content = [texts[r][s:s + n + min_bytes - 1] for r, s, n in zip(rows.to_pylist(), starts, counts)]
                none = pa.nulls(len(content), pa.int64())
                segments = pa.RecordBatch.from_arrays(
                    [found.field("anchor"), none, none, part.column("doc").take(rows), part.column("version").take(rows),
                     found.field("start"), pa.array(content, pa.binary())],
                    ["anchor", "high", "low", "doc", "version", "start", "content"])
                large = found.field("large")
                yield segments.filter(pc.invert(large))
                segments = segments.filter(large)
                content = segments["content"].to_pylist()
                places = np.stack([segments[c].to_numpy() for c in ("doc", "version", "start")], axis=1)
                for a, b in tx.chunks(list(map(len, content)), ANCHOR_LIMIT):
                    yield window_rows(content[a:b], places[a:b])
    return cut


def _marked(docs: DataFrame, min_bytes: int, anchor_limit: int) -> DataFrame:
    """Segments that are copies of others, and those whose anchor has different ones.

    ``large`` tells that the different segments of the anchor exceed ``anchor_limit`` bytes.
    """
    rows = docs.select("doc", "version", "text").mapInArrow(
        _segment_rows(min_bytes),
        "anchor int, content long, doc long, version int, start long, windows int").repartition("anchor")
    same, anchor = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    return reliable_checkpoint(
        rows.withColumn("place", F.rank().over(same.orderBy("doc", "version", "start")))
        .withColumn("copy", F.col("content").isNull() | (F.col("place") > 1))
        .withColumns({
            "differ": F.min("content").over(anchor) != F.max("content").over(anchor),
            "large": F.sum(F.when(~F.col("copy"), F.col("windows") + (min_bytes - 1)).otherwise(0)).over(anchor)
            > anchor_limit})
        .where("copy or differ").select("anchor", "doc", "version", "start", "windows", "copy", "large"))


def _packed_texts(docs: DataFrame) -> DataFrame:
    """(doc, version, _packed) of each document once.

    Segments are cut from it and repeats removed from it in one query, where
    it is shuffled a single time as long as both ask for the same rows.
    """
    return (docs.select("doc", "version", "text").mapInArrow(_pack, "doc long, version int, _packed binary")
            .where("doc IS NOT NULL AND version IS NOT NULL").dropDuplicates(["doc", "version"]))


def compared_rows(texts: DataFrame, marked: DataFrame, min_bytes: int) -> DataFrame:
    """What meets by ``anchor``: the content of segments, or single windows where the anchor is large."""
    wanted = (marked.where("not copy").groupBy("doc", "version")
              .agg(F.collect_set(F.struct("anchor", "start", "windows", "large")).alias("wanted")))
    return texts.join(wanted, ["doc", "version"]).mapInArrow(
        _contents(min_bytes),
        "anchor int, high long, low long, doc long, version int, start long, content binary")


def repeated_spans(docs: DataFrame, texts: DataFrame, min_bytes: int = MIN_BYTES,
                   anchor_limit: int = ANCHOR_LIMIT) -> DataFrame:
    """(doc, version, start, length) of passages that stand earlier; they may overlap.

    ``docs`` has doc and version, which order the documents, and text;
    ``texts`` are its texts, packed.
    """
    marked = _marked(docs, min_bytes, anchor_limit)
    found = (compared_rows(texts, marked, min_bytes)
             .repartition("anchor").sortWithinPartitions("anchor", "high", "low", "doc", "version", "start")
             .mapInArrow(_repeated_rows(min_bytes), "doc long, version int, start long, length long"))
    copies = marked.where("copy").select(
        "doc", "version", "start", (F.col("windows") + (min_bytes - 1)).cast("long").alias("length"))
    return found.unionByName(copies)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        out: list[list] = [[], [], [], []]
        for packed, spans in zip(batch.column("_packed").to_pylist(), batch.column("_spans")):
            text = unpacker.decompress(packed)
            kept, removed, n_spans = [], 0, 0
            if spans.is_valid:
                start, length = (spans.values.field(n).to_numpy() for n in ("start", "length"))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate((start + length)[order])
                apart = np.concatenate(([True], start[1:] > end[:-1]))
                start, end = start[apart], end[np.append(np.flatnonzero(apart)[1:] - 1, len(end) - 1)]
                kept = [text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)])]
                removed, n_spans = int((end - start).sum()), len(start)
            for column, value in zip(out, (len(text), removed, n_spans, b"".join(kept) if n_spans else text)):
                column.append(value)
        rest = batch.drop_columns(["_packed", "_spans"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, *(pa.array(c, pa.int64()) for c in out[:3]), pa.array(out[3], pa.binary())],
            [*rest.schema.names, "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, anchor_limit: int = ANCHOR_LIMIT) -> DataFrame:
    """``docs`` with the bytes ``kept`` in place of text, and n_bytes, n_removed and n_spans.

    A byte goes if a string of ``min_bytes`` bytes around it also starts
    earlier: in a document with a smaller doc_id (an integer) or earlier in the
    same one.  Rows without doc_id come last; rows that share an id are ordered
    by a hash of their text, and exact copies of a row count as the same
    document.  Null counts as empty.  ``n_spans`` counts the gaps, which may
    cut a character of several bytes.  ``anchor_limit`` bounds what is compared
    in one suffix array and has no influence on the result.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans").withColumns({
        "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)),
        "_version": F.shiftright(F.xxhash64("text"), 32).cast("int")})
    keyed = docs.select(F.col("_doc").alias("doc"), F.col("_version").alias("version"), "text")
    texts = _packed_texts(keyed)
    spans = (repeated_spans(keyed, texts, min_bytes, anchor_limit).groupBy("doc", "version")
             .agg(F.collect_list(F.struct("start", "length")).alias("_spans")))
    cleaned = texts.join(spans, ["doc", "version"], "left").toDF("_doc", "_version", "_packed", "_spans")
    rest = docs.drop("text")
    whole = rest.join(cleaned, ["_doc", "_version"]).drop("_doc", "_version")
    return whole.mapInArrow(_remove, tx.schema_of(
        rest.drop("_doc", "_version"), "n_bytes long", "n_removed long", "n_spans long", "kept binary"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document."""
    return remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
