"""Frequent sets of common items, counted on bitmaps of the baskets.

Where every frequent item is in a fair share of the baskets, the sets are few
but occur very often, and a row per occurrence takes far more room than the
baskets themselves.  Here the baskets are packed once into blocks that have
one bitmap per item, a bit per basket.  Each level joins the sets of the last
one into candidates, and every task counts them in its blocks by combining
bitmaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: More frequent items than this make too many pairs to count each of them.
MOST_ITEMS = 1_000
#: A block is closed once it has so many.
BASKETS_PER_BLOCK = 1 << 16
#: Sets of the last level whose candidates are counted in one go.
SETS_PER_PART = 10_000


def _pack(n_items: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(baskets: pa.ListArray) -> pa.RecordBatch:
        holds = np.zeros((n_items, -(-len(baskets) // 64) * 64), dtype=bool)
        holds[baskets.flatten().to_numpy(), np.repeat(np.arange(len(baskets)), np.diff(baskets.offsets.to_numpy()))] = True
        return pa.RecordBatch.from_arrays([pa.array([np.packbits(holds, axis=1).tobytes()], pa.binary())], ["bits"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch.column("codes"))
            n += batch.num_rows
            if n >= BASKETS_PER_BLOCK:
                yield packed(pa.concat_arrays(held))
                held, n = [], 0
        if n:
            yield packed(pa.concat_arrays(held))
    return pack


def _count(n_items: int, size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def supports(bits: np.ndarray, sets: np.ndarray) -> np.ndarray:
        found = np.empty(len(sets), dtype=np.int64)
        step = max(1, (1 << 16) // bits.shape[1])  # bitmaps of half a megabyte at once
        for start in range(0, len(sets), step):
            first, *others = sets[start:start + step].T
            both = bits[first]
            for codes in others:
                both &= bits[codes]
            found[start:start + step] = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        return found

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, totals = {}, {}
        for batch in batches:
            for i, part in enumerate(batch.column("part").to_pylist()):
                if part not in parts:
                    parts[part] = batch.column("codes")[i].values.to_numpy().reshape(-1, size).copy()
                bits = np.frombuffer(batch.column("bits")[i].as_py(), dtype=np.uint64).reshape(n_items, -1)
                totals[part] = totals.get(part, 0) + supports(bits, parts[part])
        for part, sets in parts.items():
            items = pa.ListArray.from_arrays(np.arange(0, sets.size + 1, size, dtype=np.int32), sets.ravel())
            yield pa.RecordBatch.from_arrays([items, pa.array(totals[part])], ["codes", "n"])
    return count


def common_item_levels(pairs: DataFrame, frequent: DataFrame, min_support: int, max_size: int | None = None,
                       admit: Callable[[DataFrame], DataFrame] | None = None) -> Iterator[DataFrame]:
    """Tables (items, support) of the frequent sets of 2, 3 and more items, the last one empty.

    Each is stored, since a plan that joins every level with itself would double each time.
    ``pairs`` are distinct (basket_id, item) rows; ``frequent`` has the at most
    ``MOST_ITEMS`` items to combine in column ``item``.
    """
    from cobasket.operators.candidates import prefix_candidates
    from cobasket.operators.mining import reliable_checkpoint

    spark = pairs.sparkSession
    names = sorted(r["item"] for r in frequent.select("item").collect())
    coded = spark.createDataFrame(list(enumerate(names)), "code int, item string")
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = reliable_checkpoint(
        pairs.join(F.broadcast(coded), "item").select("basket_id", "code")
        .repartition(tasks, "basket_id").groupBy("basket_id").agg(F.collect_list("code").alias("codes"))
        .select("codes").mapInArrow(_pack(len(names)), "bits binary"))
    named = F.transform("codes", lambda code: F.get(F.lit(names), code))
    level, n, size = coded.select(F.array("code").alias("codes")), len(names), 1
    while n and (max_size is None or size < max_size):
        size += 1
        part = F.pmod(F.xxhash64("items"), F.lit(1 + n // SETS_PER_PART)).alias("part")
        candidates = (prefix_candidates(level.select(F.col("codes").alias("items")))
                      .groupBy(part).agg(F.flatten(F.collect_list("items")).alias("codes")))
        level = reliable_checkpoint(
            blocks.crossJoin(F.broadcast(candidates))
            .mapInArrow(_count(len(names), size), "codes array<int>, n long")
            .groupBy("codes").agg(F.sum("n").alias("support"))
            .where(F.col("support") >= min_support).select("codes", named.alias("items"), "support"))
        if admit:
            level = reliable_checkpoint(admit(level))
        n = level.count()
        yield level
