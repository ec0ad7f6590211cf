"""Candidate generation: proposals of k-sets to count.

Given the frequent (k-1)-sets ``L(k-1)`` these operators propose k-sets that
may be frequent.  On the same input prefix ⊆ overlap ⊆ subset, and each
contains every frequent k-set; the choice changes the work done, never the
mined result.  All joins are equi-joins; the enumerations over ordered
items (pairs and subsets) join on a dense item index instead of comparing
every item with every other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.ranking import with_position


def surviving_items(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct items that appear in at least one of the sets (column ``item``)."""
    return itemsets.select(*by, F.explode("items").alias("item")).distinct()


def _indexed(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    idx = with_position(items.select("item").distinct(), ["item"], "_i")
    return idx, idx.agg(F.max("_i").alias("_m"))


def ordered_subsets(items: DataFrame, k: int) -> DataFrame:
    """Every k-subset of the given items, as sorted arrays (column ``items``).

    Items are numbered 1..m in code-point order; a subset is built by adding
    a larger index each step (``explode(sequence(i + 1, m))``) and looking the
    item up by index, an equi-join that spreads evenly over the cluster.
    """
    idx, mx = _indexed(items)
    m = mx.first()["_m"] or 0
    cur = idx.select(F.array("item").alias("items"), F.col("_i").alias("_last"))
    for _ in range(1, k):
        cur = (cur.where(F.col("_last") < m)
               .select("items", F.explode(F.sequence(F.col("_last") + 1, F.lit(m))).alias("_j"))
               .join(idx.select(F.col("_i").alias("_j"), "item"), "_j")
               .select(F.concat("items", F.array("item")).alias("items"),
                       F.col("_j").alias("_last")))
    return cur.select("items")


def pair_candidates(frequent_items: DataFrame) -> DataFrame:
    """Every unordered pair of the given items (``business_a < business_b`` order)."""
    pairs = ordered_subsets(frequent_items, 2)
    return pairs.select(F.get("items", 0).alias("item_a"), F.get("items", 1).alias("item_b"))


def prefix_candidates(level: DataFrame) -> DataFrame:
    """Unions of two sorted (k-1)-sets that share their first k-2 items."""
    k1 = F.size("items")
    a = level.select(F.slice("items", 1, k1 - 1).alias("_pre"),
                     F.element_at("items", -1).alias("_a"), k1.alias("_k"))
    b = level.select(F.slice("items", 1, k1 - 1).alias("_pre"),
                     F.element_at("items", -1).alias("_b"), k1.alias("_k"))
    return (a.join(b, ["_pre", "_k"]).where(F.col("_a") < F.col("_b"))
            .select(F.concat("_pre", F.array("_a", "_b")).alias("items")).distinct())


def overlap_candidates(level: DataFrame) -> DataFrame:
    """Unions of two (k-1)-sets that share exactly k-2 items, deduplicated.

    Each set is exploded into its drop-one subsets; two sets meet on an equal
    drop-one subset, and their union has exactly k items.
    """
    def drop_one(tag: str) -> DataFrame:
        return (level.select("items", F.posexplode("items").alias("_p", f"_x{tag}"))
                .select(F.filter("items", lambda v, i: i != F.col("_p")).alias("_core"),
                        F.col(f"_x{tag}")))
    return (drop_one("a").join(drop_one("b"), "_core").where(F.col("_xa") < F.col("_xb"))
            .select(F.array_sort(F.concat("_core", F.array("_xa", "_xb"))).alias("items"))
            .distinct())


def subset_candidates(level: DataFrame, k: int) -> DataFrame:
    """Every k-subset of the items that survive in ``level``."""
    return ordered_subsets(surviving_items(level), k)
