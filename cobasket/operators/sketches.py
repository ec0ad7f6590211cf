"""Bounded-memory estimates for counts that would otherwise need a full shuffle.

* distinct counts: theta sketches;
* heavy hitters: mergeable Misra-Gries summaries, one per partition, summed;
* quantiles: Greenwald-Khanna (``percentile_approx``);
* pair counts: a count-min sketch of all pairs in all baskets, made without listing them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.operators.mining import reliable_checkpoint

#: Baskets of up to so many items have their pairs listed, which is faster than convolving.
FEW_ITEMS = 32


def approx_distinct(df: DataFrame, key: str, value: str, log_size: int = 14) -> DataFrame:
    """(key, estimate) of distinct non-null ``value`` per ``key``, in one aggregation.

    A theta sketch keeps the ``2^log_size`` smallest hashes of a group.  It
    holds, and shuffles, no more than the group has values; up to that many the
    count is exact, beyond it the standard error is ``2^(-log_size / 2)``.
    """
    sketch = F.theta_sketch_agg(value, log_size)
    return df.groupBy(key).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias("estimate"))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        seen = 0
        for batch in batches:
            keys = batch["key"].dropna()
            seen += len(keys)
            for key, c in keys.value_counts().items():
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        rows = [(key, c, 0) for key, c in counters.items()] + [(None, 0, seen)]
        yield pd.DataFrame(rows, columns=["key", "count", "rows"])
    return summarize


def heavy_hitters(df: DataFrame, key: str, fraction: float, error: float) -> DataFrame:
    """Keys holding at least ``fraction`` of the non-null rows, in one pass.

    Each partition keeps at most ``k`` counters (Misra-Gries); a counter
    underestimates its key by at most rows / (k + 1), and summing the
    partitions' counters keeps that bound for the whole table.  With
    k = ceil(1 / error) every estimate lies in [count - error * R, count].
    Keys with estimate >= (fraction - error) * R are returned, which
    includes every key at the fraction.
    """
    k = math.ceil(1.0 / error)
    summaries = (df.select(F.col(key).cast("string").alias("key"))
                 .mapInPandas(_misra_gries(k), "key string, count long, rows long"))
    merged = reliable_checkpoint(summaries.groupBy("key").agg(
        F.sum("count").alias("estimate"), F.sum("rows").alias("rows")))
    total = merged.agg(F.sum("rows")).first()[0] or 0
    return (merged.where(F.col("key").isNotNull() & (F.col("estimate") >= F.lit((fraction - error) * total)))
            .select(F.col("key").alias(key), F.col("estimate").cast("long")))


def _cell(item: str, width: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "row", item), F.lit(width)).cast("int")


def _pair_cells(width: int, depth: int):
    """Adds up the sketches of baskets given as (row, n, cells, counts): how many items fall in each cell."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((depth, width), dtype=np.int64)
        for batch in batches:
            narrow = batch["n"] <= FEW_ITEMS
            for n, same in batch[narrow].groupby("n"):  # baskets of one size at once
                items = np.repeat(np.concatenate(same["cells"].tolist()), np.concatenate(same["counts"].tolist()))
                first, second = np.triu_indices(n, 1)
                items = items.reshape(-1, n)
                sums = (items[:, first] + items[:, second]) % width + same["row"].to_numpy()[:, None] * width
                total += np.bincount(sums.ravel(), minlength=depth * width).reshape(depth, width)
            wide = batch[~narrow]
            for row, cells, counts in zip(wide["row"], wide["cells"], wide["counts"]):
                held = np.zeros(width)
                held[cells] = counts
                ordered = np.rint(np.fft.irfft(np.fft.rfft(held) ** 2, width)).astype(np.int64)
                np.subtract.at(ordered, 2 * cells % width, counts)  # an item with itself is no pair
                total[row] += ordered // 2
        row, bucket = total.nonzero()
        yield pd.DataFrame({"row": row, "bucket": bucket, "count": total[row, bucket]})
    return add


def pair_sketch(pairs: DataFrame, width: int, depth: int, seed: int = 29) -> DataFrame:
    """Count-min sketch (row, bucket, count) of the unordered item pairs of all baskets.

    ``pairs(basket_id, item)`` are distinct.  A pair's bucket is the sum of its
    items' cells, modulo ``width``; two different pairs still meet with
    probability 1 / width.  All pairs of a basket are then counted by
    convolving its cells with themselves, in time that doesn't grow with the
    square of the basket.
    """
    cells = (pairs.repartition("basket_id")
             .select("basket_id", "item", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
             .groupBy("basket_id", "row", _cell("item", width, seed).alias("cell")).agg(F.count("*").alias("n"))
             .groupBy("basket_id", "row").agg(F.collect_list(F.struct("cell", "n")).alias("held"), F.sum("n").alias("n"))
             .where("n > 1").select("row", "n", F.col("held.cell").alias("cells"), F.col("held.n").alias("counts")))
    return (cells.mapInPandas(_pair_cells(width, depth), "row int, bucket int, count long")
            .groupBy("row", "bucket").agg(F.sum("count").alias("count")))


def pair_estimates(sketch: DataFrame, queries: DataFrame, width: int, depth: int, seed: int = 29) -> DataFrame:
    """(a, b, estimate) for each distinct pair of ``queries(a, b)``: the smallest of its ``depth`` buckets."""
    buckets = (queries.select("a", "b", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
               .withColumn("bucket", F.pmod(_cell("a", width, seed) + _cell("b", width, seed), F.lit(width))))
    return (buckets.join(sketch, ["row", "bucket"], "left")
            .groupBy("a", "b").agg(F.min(F.coalesce("count", F.lit(0))).alias("estimate")))


def count_min_dimensions(epsilon: float, delta: float) -> tuple[int, int]:
    """(width, depth) so an estimate exceeds the count by more than epsilon * total
    with probability at most delta: width = ceil(e / epsilon), depth = ceil(ln(1 / delta))."""
    return math.ceil(math.e / epsilon), math.ceil(math.log(1.0 / delta))
