"""SimHash near-duplicate detection with a binary trie self-join.

Fingerprints are walked as a binary trie joined with itself: pairs of nodes are
followed together, differing bits add up, and a pair is dropped as soon as they
exceed the budget.  Two fingerprints within ``b`` bits agree in at least one of
``b + 1`` blocks of bits, so the trie is built ``b + 1`` times with another
block on top; below that block's nodes the walk starts with nothing spent, and
Spark spreads these nodes over its tasks.  A node that holds more fingerprints
than a task should take is walked further by Spark itself, ``STEP`` bits at a
time.  A fingerprint has at most C(64, 1) + ... + C(64, b) others within b bits
(2,080 for b = 2), so hot groups can't make the links grow quadratically.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cobasket.llm.text import schema_of, utf8_texts, with_row_key
from cobasket.operators.graph import component_roots
from cobasket.operators.mining import reliable_checkpoint
from cobasket.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints below one pair of nodes that a task takes at once.
NODE_SIZE = 200_000
STEP = 4


def simhash_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n, ones = len(words) - k + 1, np.zeros(BITS, np.int64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    for at in range(0, n, 1 << 16):
        part = np.fromiter(hashes, np.dtype(">u8"), min(1 << 16, n - at))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (a signed long) in place of ``text``; null counts as empty."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash_of(t, shingle_words) for t in utf8_texts(batch.column("text"))),
                                np.uint64, batch.num_rows)
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found.view(np.int64))],
                                             [*kept.schema.names, "fingerprint"])

    return docs.mapInArrow(fingerprints, schema_of(docs.drop("text"), "fingerprint long"))


def _walk(values: np.ndarray, pairs: np.ndarray, depth: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Pairs of values within ``max_bits``, from pairs of trie nodes.

    ``values`` are sorted below each node.  A row of ``pairs`` is (start, end,
    start, end, bits spent) of two nodes at the same ``depth``; a node paired
    with itself stands for all pairs below it.
    """
    stack = [(int(d), pairs[depth == d]) for d in np.unique(depth)]
    while stack:
        bit, (a0, a1, b0, b1, spent) = (top := stack.pop())[0], top[1].T
        small = ((a1 - a0) * (b1 - b0) <= 64) | (bit == BITS)
        n, m = (a1 - a0)[small], (b1 - b0)[small]
        cell = np.arange((n * m).sum()) - np.repeat(np.cumsum(n * m) - n * m, n * m)
        left = np.repeat(a0[small], n * m) + cell // np.repeat(m, n * m)
        right = np.repeat(b0[small], n * m) + cell % np.repeat(m, n * m)
        near = (np.bitwise_count(values[left] ^ values[right]) <= max_bits) & (left != right)
        yield np.stack([values[left[near]], values[right[near]]])
        a0, a1, b0, b1, spent = (x[~small] for x in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(BITS - 1 - bit)) & np.uint64(1)))).astype(np.int64)
        a, b, self_pair = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0]), a0 == b0
        below = np.concatenate([
            np.stack([a0, a, b0, b, spent]), np.stack([a, a1, b, b1, spent]),
            np.stack([a0, a, b, b1, spent + 1]),
            np.stack([a, a1, b0, b, np.where(self_pair, max_bits + 1, spent + 1)])], axis=1).T
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= max_bits)]
        stack += [(bit + 1, below[i:i + 500_000]) for i in range(0, len(below), 500_000)]


def _join_nodes(max_bits: int):
    """Join the pairs of nodes of a partition sorted by pair, side and value."""
    def links(table: pa.Table) -> pa.RecordBatch:
        pair, side, depth, spent, turn = (table[c].to_numpy() for c in ("pair", "side", "depth", "spent", "turn"))
        values = table["value"].to_numpy().view(np.uint64)
        first = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (side[1:] != side[:-1]))))
        last = np.append(first[1:], len(pair))
        nxt = np.minimum(np.arange(len(first)) + 1, len(first) - 1)
        crossed = (pair[first[nxt]] == pair[first]) & (side[first] == 0) & (nxt > np.arange(len(first)))
        own = (side[first] == -1)
        i = np.flatnonzero(own | crossed)
        j = np.where(own[i], i, nxt[i])
        nodes = np.stack([first[i], last[i], first[j], last[j], spent[first[i]]], axis=1).astype(np.int64)
        order, found = turn[first[i]], []
        for t in np.unique(order):
            shift = np.uint64(t)
            for near in _walk(values, nodes[order == t], depth[first[i]][order == t], max_bits):
                found.append((near >> shift) | (near << (np.uint64(BITS) - shift) if t else np.uint64(0)))
        near = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1) if found else np.zeros((2, 0), np.uint64)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(near)], ["src", "dst"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= 2 * NODE_SIZE:  # all but the last pair are complete
                table = pa.Table.from_batches(held)
                pair = table["pair"].to_numpy()
                cut = int(np.searchsorted(pair, pair[-1]))
                if cut:
                    yield links(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
                    rows -= cut
        if rows:
            yield links(pa.Table.from_batches(held))
    return join


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS,
                      node_size: int = NODE_SIZE) -> DataFrame:
    """(src, dst) for the distinct ``fingerprint`` values that differ in 1 to ``max_bits`` bits.

    A pair may come more than once.
    """
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    turned = F.explode(F.array(*[
        F.struct(F.lit(at).alias("turn"), F.lit(end - at).alias("depth"),
                 F.expr(f"shiftleft(fingerprint, {at}) | shiftrightunsigned(fingerprint, {BITS - at})"
                        if at else "fingerprint").alias("value"))
        for at, end in zip(edges, edges[1:])]))
    nodes = (fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
             .select(turned.alias("t")).select("t.*")
             .withColumns({"pair": F.expr("xxhash64(turn, shiftrightunsigned(value, 64 - depth))"),
                           "side": F.lit(-1), "spent": F.lit(0)}))
    nodes = reliable_checkpoint(nodes)
    while True:
        sizes = nodes.groupBy("pair").agg(F.count("*").alias("n"), F.min("depth").alias("at"))
        large = reliable_checkpoint(sizes.where((F.col("n") > node_size) & (F.col("at") < BITS)).select("pair"))
        if large.isEmpty():
            break
        rest = nodes.join(large, "pair", "left_anti")
        nodes = reliable_checkpoint(rest.unionByName(_descend(nodes.join(large, "pair", "left_semi"), max_bits)))
    spread = nodes.repartition("pair").sortWithinPartitions("pair", "side", F.col("value") < 0, "value")
    return spread.mapInArrow(_join_nodes(max_bits), "src long, dst long")


def _descend(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Replace each pair of nodes by the pairs of their descendants ``STEP`` bits below."""
    masks = [m for m in range(1 << STEP) if m.bit_count() <= max_bits]
    step = F.least(F.lit(STEP), F.lit(BITS) - F.col("depth"))
    child = F.expr(f"shiftrightunsigned(value, 64 - depth - least({STEP}, 64 - depth))"
                   f" & (shiftleft(1L, least({STEP}, 64 - depth)) - 1)")
    moved = nodes.withColumn("child", child).withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
    other = F.col("child").bitwiseXOR(F.col("mask"))
    left = F.when(F.col("side") == 1, other).otherwise(F.col("child"))
    right = F.when(F.col("side") == 1, F.col("child")).otherwise(other)
    alone = F.col("side") == -1
    low, high = F.least(left, right), F.greatest(left, right)
    return (moved.withColumn("spent", F.col("spent") + F.bit_count("mask"))
            .where(F.col("spent") <= max_bits).where(F.col("mask") < F.expr(f"shiftleft(1, least({STEP}, 64 - depth))"))
            .select("turn", (F.col("depth") + step).alias("depth"), "value",
                    F.when(alone, F.xxhash64("pair", low, high)).otherwise(F.xxhash64("pair", left, right)).alias("pair"),
                    F.when(alone & (F.col("mask") == 0), -1)
                    .when(alone, (F.col("child") == high).cast("int")).otherwise(F.col("side")).alias("side"), "spent"))


def with_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, root): root is the same for all fingerprints linked with each other."""
    roots = component_roots(near_fingerprints(prints, max_bits)).withColumnRenamed("vertex", "fingerprint")
    return (prints.select("fingerprint").distinct().join(roots, "fingerprint", "left")
            .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs(doc_id, text)``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id reachable over links.  Texts without
    words, null ones included, have fingerprint 0 and are linked like any other.
    component_id is null where no row of the component has a doc_id.
    """
    prints = reliable_checkpoint(with_fingerprints(docs.select("doc_id", "text"), shingle_words))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    groups = with_groups(prints, max_bits).join(least, "fingerprint")
    components = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = groups.join(components, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Rows without doc_id stay only where no row of their group has one.
    """
    keyed = with_row_key(docs)
    prints = reliable_checkpoint(
        with_fingerprints(keyed.select("doc_id", "_id_key", "_text_key", "text"), shingle_words))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_text_key", "_id_key")
    first = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = (with_groups(prints, max_bits).join(first, "fingerprint")
            .groupBy("root").agg(F.min("first").alias("first")).select("first._id_key", "first._text_key"))
    copies = Window.partitionBy("_id_key", "_text_key").orderBy("_id_key")
    return (keyed.join(kept, ["_id_key", "_text_key"]).withColumn("_copy", F.row_number().over(copies))
            .where("_copy = 1").select(*docs.columns))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
