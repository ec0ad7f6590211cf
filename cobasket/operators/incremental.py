"""Keeping frequent sets current as interactions arrive, without mining again.

When new (basket, item) pairs arrive, a set's support changes only through
the baskets that gained items.  Every maintained frequent set is recounted in
those changed baskets alone (new count minus old count).  A set that was not
frequent can become frequent only if some changed basket contains it, because
the threshold never falls as the number of baskets grows; such sets are
generated level by level from the changed baskets (every subset must be
frequent now) and only they are counted over all baskets.  This is the
update scheme of Cheung et al. (FUP, ICDE 1996) for baskets that grow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.baskets import distinct_pairs
from cobasket.operators.mining import (DEFAULT_SPLIT_WIDTH, Occurrences, _finish,
                                       extend_occurrences, level_wise, reliable_checkpoint)
from cobasket.operators.support import itemset_support


def _all_subsets_frequent(cands: DataFrame, level: DataFrame) -> DataFrame:
    """Candidates whose every drop-one subset is in ``level`` (Apriori pruning)."""
    subsets = (cands.select("items", F.posexplode("items").alias("_p", "_x"))
               .select("items", F.filter("items", lambda v, i: i != F.col("_p")).alias("_sub")))
    missing = subsets.join(level.select(F.col("items").alias("_sub")), "_sub", "left_anti")
    return cands.join(missing.select("items").distinct(), "items", "left_anti")


def update_frequent_sets(old_pairs: DataFrame, added: DataFrame, old_result: DataFrame | None,
                         threshold: Callable[[int], int],
                         split_width: int = DEFAULT_SPLIT_WIDTH) -> DataFrame:
    """Frequent sets over ``old_pairs`` ∪ ``added`` given those over ``old_pairs``.

    ``added`` holds only pairs not already in ``old_pairs``; ``threshold``
    maps the number of baskets to the minimum support.
    """
    old_pairs = distinct_pairs(old_pairs)
    all_pairs = old_pairs.unionByName(distinct_pairs(added))
    if old_result is None:
        return level_wise(all_pairs, threshold, split_width=split_width)
    all_pairs = reliable_checkpoint(all_pairs)
    n = int(all_pairs.agg(F.countDistinct("basket_id")).first()[0])
    s = threshold(n) if n else 1
    changed = added.select("basket_id").distinct()
    new_changed = reliable_checkpoint(all_pairs.join(changed, "basket_id", "left_semi"))
    old_changed = old_pairs.join(changed, "basket_id", "left_semi")

    def recount(k: int) -> DataFrame:
        kept = old_result.where(F.col("size") == k).select("items", F.col("support").alias("_old"))
        plus = itemset_support(new_changed, kept.select("items"), split_width=split_width) \
            .select("items", F.col("support").alias("_plus"))
        minus = itemset_support(old_changed, kept.select("items"), split_width=split_width) \
            .select("items", F.col("support").alias("_minus"))
        return (kept.join(plus, "items", "left").join(minus, "items", "left")
                .select("items", (F.col("_old") + F.coalesce("_plus", F.lit(0))
                                  - F.coalesce("_minus", F.lit(0))).alias("support")))

    levels = []
    singles = new_changed.select(F.array("item").alias("items")).distinct()
    fresh = singles.join(old_result.where(F.col("size") == 1).select("items"), "items", "left_anti")
    counted = itemset_support(all_pairs, fresh, split_width=split_width).select("items", "support")
    level = reliable_checkpoint(recount(1).unionByName(counted).where(F.col("support") >= s))
    occ_pairs = new_changed.join(level.select(F.get("items", 0).alias("item")), "item", "left_semi")
    init = Occurrences(occ_pairs, [], split_width)
    occ = init.occ
    k = 1
    while not level.isEmpty():
        levels.append(level.withColumn("size", F.lit(k)))
        k += 1
        extended = extend_occurrences(occ, init.wide_items, [])
        pruned = _all_subsets_frequent(extended.select("items").distinct(), level)
        occ = reliable_checkpoint(extended.join(pruned, "items", "left_semi"))
        generated = occ.select("items").distinct()
        fresh = generated.join(old_result.where(F.col("size") == k).select("items"), "items", "left_anti")
        counted = itemset_support(all_pairs, fresh, split_width=split_width).select("items", "support")
        level = reliable_checkpoint(recount(k).unionByName(counted).where(F.col("support") >= s))
        occ = occ.join(level.select("items"), "items", "left_semi")
    if not levels:
        return _finish([level.withColumn("size", F.lit(1))], [])
    return _finish(levels, [])
