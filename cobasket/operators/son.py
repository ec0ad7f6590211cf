"""SON: two-pass exact mining over chunks of baskets.

Pass 1 mines every chunk at a lowered threshold and unions the results into
*candidates*, a superset of the answer.  Pass 2 counts the candidates over
all baskets.  A chunk is a column computed from the basket key (by default
the code point of the key's last character mod ``n``), so the candidates do
not depend on how Spark happens to partition the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.functions.thresholds import (equal_threshold, floor_threshold,
                                           proportional_threshold)
from cobasket.operators.baskets import chunk_by_last_character, distinct_pairs
from cobasket.operators.mining import DEFAULT_SPLIT_WIDTH, level_wise
from cobasket.operators.support import filter_min_support, itemset_support

POLICIES = ("equal", "proportional", "floor")


def with_chunk(pairs: DataFrame, chunk: Column | None = None, n: int = 2) -> DataFrame:
    """Distinct pairs with an ``int`` chunk column; checks it lies in [0, n)."""
    c = chunk if chunk is not None else chunk_by_last_character("basket_id", n)
    c = c.cast("int")
    checked = F.when((c >= 0) & (c < n), c).otherwise(
        F.raise_error(F.lit(f"chunk outside [0, {n})"))).cast("int")
    return distinct_pairs(pairs).withColumn("chunk", checked)


def chunk_thresholds(chunked: DataFrame, s: int, n: int = 2) -> DataFrame:
    """Per chunk: baskets N_c and the three policies' thresholds.

    Columns: chunk, baskets, s, equal_threshold, proportional_threshold,
    floor_threshold (all exact integers).
    """
    per_chunk = (chunked.select("chunk", "basket_id").distinct()
                 .groupBy("chunk").agg(F.count("*").alias("baskets")))
    total = F.sum("baskets").over(_all_rows())
    return (per_chunk
            .withColumn("s", F.lit(int(s)).cast("long"))
            .withColumn("equal_threshold", equal_threshold(F.col("s"), n))
            .withColumn("proportional_threshold",
                        proportional_threshold(F.col("s"), F.col("baskets"), total))
            .withColumn("floor_threshold", floor_threshold(F.col("s"), n))
            .select("chunk", F.col("baskets").cast("long"), "s", "equal_threshold",
                    "proportional_threshold", "floor_threshold"))


def _all_rows():
    from pyspark.sql import Window
    # The per-chunk table has one row per chunk (at most n rows).
    return Window.partitionBy(F.lit(0))


def chunk_frequent_itemsets(pairs: DataFrame, s: int, *, chunk: Column | None = None,
                            n: int = 2, policy: str = "equal",
                            split_width: int = DEFAULT_SPLIT_WIDTH) -> DataFrame:
    """Per chunk, every set frequent within it at the policy's threshold."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    chunked = with_chunk(pairs, chunk, n)
    thresholds = chunk_thresholds(chunked, s, n).select(
        "chunk", F.col(f"{policy}_threshold").alias("min_support"))
    return level_wise(chunked.select("chunk", "basket_id", "item"), thresholds,
                      by=["chunk"], split_width=split_width)


def son_candidates(pairs: DataFrame, s: int, *, chunk: Column | None = None, n: int = 2,
                   policy: str = "equal", split_width: int = DEFAULT_SPLIT_WIDTH) -> DataFrame:
    """SON pass 1: the distinct sets frequent in at least one chunk (items, size)."""
    per_chunk = chunk_frequent_itemsets(pairs, s, chunk=chunk, n=n, policy=policy,
                                        split_width=split_width)
    return per_chunk.select("items", "size").distinct()


def son_frequent_itemsets(pairs: DataFrame, s: int, *, chunk: Column | None = None,
                          n: int = 2, policy: str = "equal",
                          split_width: int = DEFAULT_SPLIT_WIDTH,
                          candidates: DataFrame | None = None) -> DataFrame:
    """SON pass 2: count the candidates over all baskets and keep support >= s."""
    if candidates is None:
        candidates = son_candidates(pairs, s, chunk=chunk, n=n, policy=policy,
                                    split_width=split_width)
    counted = itemset_support(distinct_pairs(pairs), candidates, split_width=split_width)
    return filter_min_support(counted, s)
