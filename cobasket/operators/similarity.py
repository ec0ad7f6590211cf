"""Set similarity between items through the baskets they share.

The exact operator compares items through their narrower baskets first: two
similar items share one of those, so a basket that holds a large part of all
items proposes few pairs (prefix filtering).  The approximate
operator uses MinHash signatures and banding (locality-sensitive hashing)
to propose candidate pairs, so a small fraction of similar pairs can be missed.
Both count every candidate exactly, so no returned pair is wrong.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobasket.operators.baskets import distinct_pairs
from cobasket.operators.mining import DEFAULT_SPLIT_WIDTH, reliable_checkpoint
from cobasket.operators.support import itemset_support


def item_sizes(pairs: DataFrame) -> DataFrame:
    """Number of distinct baskets per item (``n``)."""
    return pairs.select("basket_id", "item").distinct().groupBy("item").agg(F.count("*").alias("n"))


def _with_jaccard(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    sa = sizes.select(F.col("item").alias("item_a"), F.col("n").alias("_na"))
    sb = sizes.select(F.col("item").alias("item_b"), F.col("n").alias("_nb"))
    return (shared.join(sa, "item_a").join(sb, "item_b")
            .withColumn("jaccard", F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared")))
            .drop("_na", "_nb"))


def _similar_candidates(kept: DataFrame, min_jaccard: float) -> DataFrame:
    """(item_a, item_b) that may reach the threshold, out of ``kept(basket_id, item, n)``.

    Two sets with Jaccard J share at least J times the larger one.  Fewer than
    that of an item's widest baskets are left aside, so similar items still
    meet in one of the others.  What they share there, and the most that the
    baskets left aside can add, has to reach J / (1 + J) of both sizes.
    """
    widths = kept.groupBy("basket_id").agg(F.count("*").alias("w"))
    rows = reliable_checkpoint(kept.join(widths, "basket_id"))
    widest = Window.partitionBy("item").orderBy(F.desc("w"))
    aside = (rows.groupBy("item", "n", "w").agg(F.count("*").alias("m")).withColumn("m", F.sum("m").over(widest))
             .where(F.col("m") < F.col("n") * min_jaccard - 1e-9)
             .groupBy("item").agg(F.min("w").alias("top"), F.max("m").alias("aside")))
    rows = (rows.join(aside, "item", "left").where("top IS NULL OR w < top")
            .withColumn("side", F.struct("item", "n", F.coalesce("top", F.lit(1 << 62)).alias("top"),
                                         F.coalesce("aside", F.lit(0)).alias("aside"))))
    # a wide basket is compared in several tasks
    parts = F.ceil(F.col("w") / DEFAULT_SPLIT_WIDTH).cast("int")
    a = rows.select("basket_id", F.pmod(F.xxhash64("item"), parts).cast("int").alias("part"), F.col("side").alias("a"))
    b = rows.select("basket_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("side").alias("b"))
    both = (a.join(b, ["basket_id", "part"])
            .where((F.col("a.item") < F.col("b.item"))
                   & (F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * min_jaccard - 1e-9))
            .groupBy("a", "b").agg(F.count("*").alias("met")))
    more = F.when(F.col("a.top") <= F.col("b.top"), F.col("a.aside")).otherwise(F.col("b.aside"))
    least = (F.col("a.n") + F.col("b.n")) * (min_jaccard / (1 + min_jaccard)) - 1e-9
    return both.where(F.col("met") + more >= least).select(
        F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))


def _verified(kept: DataFrame, sizes: DataFrame, candidates: DataFrame, min_jaccard: float) -> DataFrame:
    """The candidates (item_a, item_b) that reach the threshold, with ``shared`` and ``jaccard``."""
    shared = itemset_support(kept, candidates.select(F.array("item_a", "item_b").alias("items"))).select(
        F.get("items", 0).alias("item_a"), F.get("items", 1).alias("item_b"), F.col("support").alias("shared"))
    return (_with_jaccard(shared, sizes).where(F.col("jaccard") >= F.lit(min_jaccard))
            .select("item_a", "item_b", F.col("shared").cast("long"), "jaccard"))


def jaccard_pairs(pairs: DataFrame, min_jaccard: float, min_size: int = 1) -> DataFrame:
    """Exact Jaccard of every pair of items (each in >= ``min_size`` baskets) at or above the threshold."""
    pairs = reliable_checkpoint(distinct_pairs(pairs))
    sizes = item_sizes(pairs).where(F.col("n") >= min_size)
    kept = pairs.join(sizes, "item")
    return _verified(kept, sizes, _similar_candidates(kept, min_jaccard), min_jaccard)


def lsh_parameters(threshold: float, recall: float, confidence: float,
                   rows: int = 3) -> tuple[int, int]:
    """(bands, rows) so a pair at ``threshold`` collides in some band with high probability.

    A pair of similarity J collides in one band with probability J^r, so in
    at least one of b bands with 1 - (1 - J^r)^b.  b is chosen so a pair at
    the threshold is missed with probability at most (1 - recall) *
    (1 - confidence); by Markov's inequality the missed fraction then exceeds
    1 - recall with probability at most 1 - confidence.
    """
    miss = (1.0 - recall) * (1.0 - confidence)
    p = threshold ** rows
    bands = max(1, math.ceil(math.log(miss) / math.log(1.0 - p)))
    return bands, rows


def minhash_candidates(pairs: DataFrame, bands: int, rows: int, seed: int = 17) -> DataFrame:
    """Item pairs (item_a < item_b) whose MinHash signatures agree on a whole band."""
    minima = [F.min(F.xxhash64(F.lit(seed), F.lit(i), "basket_id")).alias(f"_m{i}") for i in range(bands * rows)]
    signature = pairs.groupBy("item").agg(*minima)
    keys = F.array(*[F.xxhash64(*[f"_m{i}" for i in range(band * rows, (band + 1) * rows)])
                     for band in range(bands)])
    banded = signature.select("item", F.posexplode(keys).alias("_band", "_key"))
    a = banded.select(F.col("item").alias("item_a"), "_band", "_key")
    b = banded.select(F.col("item").alias("item_b"), "_band", "_key")
    return (a.join(b, ["_band", "_key"]).where(F.col("item_a") < F.col("item_b"))
            .select("item_a", "item_b").distinct())


def approx_jaccard_pairs(pairs: DataFrame, report_threshold: float, target: float,
                         recall: float = 0.9, confidence: float = 0.99,
                         min_size: int = 1, seed: int = 17) -> DataFrame:
    """Pairs with exact Jaccard >= ``report_threshold`` among LSH candidates tuned for ``target``."""
    sizes = item_sizes(pairs).where(F.col("n") >= min_size)
    kept = pairs.join(sizes.select("item"), "item", "left_semi")
    bands, rows = lsh_parameters(target, recall, confidence)
    cand = minhash_candidates(kept, bands, rows, seed)
    return _verified(kept, sizes, cand, report_threshold).select("item_a", "item_b", "jaccard")
