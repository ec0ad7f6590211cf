"""Support counting of given itemsets: the containment join.

Testing every wanted set against every basket would take a cross join.  Two
methods avoid it, chosen by the number of different items that are wanted:

* few items: a basket's occurrences are built by prefix extension, restricted
  at level ``k`` to the length-k prefixes of the wanted sets.  The prefixes are
  shared by many sets, and a basket is never wider than the wanted items.
* many items: what a basket holds of them may grow with the square of its
  width.  So each set starts from the baskets that hold its rarest item, and
  those are looked up for its other items, the rarer ones first.  The work is
  bounded by the support of the rarest items, however wide a basket is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.baskets import distinct_pairs
from cobasket.operators.mining import (DEFAULT_SPLIT_WIDTH, Occurrences,
                                       extend_occurrences, reliable_checkpoint,
                                       semi_join_stored)

#: Up to so many different items, sets are counted by prefix extension.
FEW_ITEMS = 256


def containment_join(pairs: DataFrame, itemsets: DataFrame, *, by: Sequence[str] = (),
                     split_width: int = DEFAULT_SPLIT_WIDTH) -> DataFrame:
    """One row ``(by..., basket_id, items)`` per basket and wanted set it contains.

    ``itemsets`` has column ``items`` (canonical arrays) and the ``by`` columns.
    """
    by = list(by)
    wanted = reliable_checkpoint(
        itemsets.select(*by, "items").where(F.size("items") > 0).distinct()
        .withColumn("_k", F.size("items")))
    max_k = wanted.agg(F.max("_k")).first()[0]
    if max_k is None:
        return (pairs.select(*by, "basket_id").limit(0)
                .withColumn("items", F.array().cast("array<string>")))
    pairs = distinct_pairs(pairs, by)
    all_items = wanted.select(*by, F.explode("items").alias("item")).distinct().persist()
    n_items = all_items.count()
    if n_items > FEW_ITEMS:
        out = _by_rarest_item(pairs, wanted.drop("_k"), by)
        all_items.unpersist()
        return out
    return _by_extension(pairs, wanted, max_k, all_items, by, split_width, n_items > split_width)


def _by_extension(pairs: DataFrame, wanted: DataFrame, max_k: int, all_items: DataFrame, by: list[str],
                  split_width: int, may_be_wide: bool) -> DataFrame:
    """The containment join for few items.

    The prefix tables are cached and filled first, so Spark knows their bytes
    and broadcasts the small ones instead of shuffling the occurrences.
    """
    keys = [*by, "items"]
    kept = semi_join_stored(pairs, all_items, [*by, "item"]).persist(
        StorageLevel.MEMORY_AND_DISK)

    def restricted(df: DataFrame, table: DataFrame) -> DataFrame:
        table = table.persist()
        table.count()
        return semi_join_stored(df, table, keys), table

    def prefixes(k: int) -> DataFrame:
        return (wanted.where(F.col("_k") >= k)
                .select(*by, F.slice("items", 1, k).alias("items")).distinct())

    def whole(k: int) -> DataFrame:
        return wanted.where(F.col("_k") == k).select(*by, "items")

    held = [all_items, kept]
    init = Occurrences(kept, by, split_width, may_be_wide)
    occ, table = restricted(init.occ, prefixes(1))
    occ = occ.persist(StorageLevel.MEMORY_AND_DISK)
    held += [occ, table]
    match, table = restricted(occ, whole(1))
    matches = [match]
    held.append(table)
    for k in range(2, max_k + 1):
        occ, table = restricted(extend_occurrences(occ, init.wide_items, by), prefixes(k))
        occ = occ.persist(StorageLevel.MEMORY_AND_DISK)
        held += [occ, table]
        match, table = restricted(occ, whole(k))
        matches.append(match)
        held.append(table)
    out = matches[0]
    for m in matches[1:]:
        out = out.unionByName(m)
    out = reliable_checkpoint(out.select(*by, "basket_id", "items"))
    for df in held:
        df.unpersist()
    return out


def _by_rarest_item(pairs: DataFrame, wanted: DataFrame, by: list[str]) -> DataFrame:
    """The containment join for many items."""
    wanted = reliable_checkpoint(wanted.withColumn("_set", F.monotonically_increasing_id()))
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    counts = pairs.groupBy(*by, "item").agg(F.count("*").alias("_n"))
    # a set with an item that no basket holds comes out shorter and is dropped
    paths = reliable_checkpoint(
        wanted.select(*by, "_set", F.size("items").alias("_k"), F.explode("items").alias("item"))
        .join(counts, [*by, "item"])
        .groupBy(*by, "_set", "_k").agg(F.array_sort(F.collect_list(F.struct("_n", "item"))).alias("_path"))
        .where(F.size("_path") == F.col("_k"))
        .select(*by, "_set", F.col("_path.item").alias("_path")))
    longest = paths.agg(F.max(F.size("_path"))).first()[0] or 1

    def step(rows: DataFrame) -> DataFrame:
        """Moves the first item of the path to ``item``."""
        return rows.withColumns({"item": F.get("_path", F.lit(0)), "_path": F.slice("_path", 2, F.size("_path"))})

    found = step(paths).join(pairs, [*by, "item"]).select(*by, "basket_id", "_set", "_path")
    complete, held = [], [pairs]
    for _ in range(longest - 1):
        found = found.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(found)
        complete.append(found.where(F.size("_path") == 0))
        found = (step(found.where(F.size("_path") > 0)).join(pairs, [*by, "basket_id", "item"], "left_semi")
                 .select(*by, "basket_id", "_set", "_path"))
    for part in complete:
        found = found.unionByName(part)
    out = reliable_checkpoint(found.join(wanted.select("_set", "items"), "_set").select(*by, "basket_id", "items"))
    for df in held:
        df.unpersist()
    return out


def itemset_support(pairs: DataFrame, itemsets: DataFrame, *, by: Sequence[str] = (),
                    split_width: int = DEFAULT_SPLIT_WIDTH) -> DataFrame:
    """Exact support of each wanted set; a set in no basket gives no row."""
    matches = containment_join(pairs, itemsets, by=by, split_width=split_width)
    return (matches.groupBy(*by, "items").agg(F.count("*").alias("support"))
            .select(*by, "items", F.size("items").cast("int").alias("size"),
                    F.col("support").cast("long")))


def filter_min_support(counted: DataFrame, s: int) -> DataFrame:
    """Keep counts of at least ``s``."""
    return counted.where(F.col("support") >= F.lit(int(s)))
