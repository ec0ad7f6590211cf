"""A stored index that tells how many baskets hold all or any of some items.

Baskets are numbered, and each item has the sorted numbers of the baskets that
hold it, cut into parts of 1,048,576 baskets.  The index is never larger than
the pairs it was made from.  Sets are looked up with their most common item
first and in sorted order, so that sets with the same common items count these
once and only the holders of rarer items are gone through again.  The baskets
themselves are not read again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.baskets import distinct_pairs
from cobasket.operators.mining import reliable_checkpoint
from cobasket.operators.ranking import with_position

#: Baskets in a part of the index.
BASKETS_PER_PART = 1 << 20
#: Sets that one task looks up in a part of the index.
SETS_PER_TASK = 1 << 15
#: Stands for the items that no basket holds; after all others.
UNKNOWN = (1 << 31) - 1


def set_index(pairs: DataFrame) -> DataFrame:
    """(item, part, baskets) of (basket_id, item) rows; nulls and repeated rows add nothing."""
    pairs = distinct_pairs(pairs)
    numbers = with_position(pairs.select("basket_id").distinct(), ["basket_id"], "number")
    return (pairs.join(numbers, "basket_id")
            .groupBy("item", F.floor(F.col("number") / BASKETS_PER_PART).cast("int").alias("part"))
            .agg(F.sort_array(F.collect_list((F.col("number") % BASKETS_PER_PART).cast("int"))).alias("baskets")))


def look_up_sets(index: DataFrame, itemsets: DataFrame, sets_per_task: int = SETS_PER_TASK) -> DataFrame:
    """(items, size, all_of, any_of) for each distinct set in column ``items`` of ``itemsets``.

    ``all_of`` counts the baskets that hold every item, ``any_of`` those that
    hold at least one.  Both are 0 for items that the index doesn't know.
    Each task looks up ``sets_per_task`` sets in one part of the index, of
    which it gets the items that these sets name.
    """
    asked = reliable_checkpoint(itemsets.select("items").distinct().withColumn("_id", F.monotonically_increasing_id()))
    wanted = asked.select("_id", F.explode("items").alias("item"))
    held = index.groupBy("item").agg(F.sum(F.size("baskets")).alias("_n")).join(wanted, "item", "left_semi")
    codes = with_position(held, [F.desc("_n"), "item"], "_code").select("item", F.col("_code").cast("int").alias("code"))
    coded = (wanted.join(codes, "item", "left").groupBy("_id")
             .agg(F.sort_array(F.collect_list(F.coalesce("code", F.lit(UNKNOWN)))).alias("codes")))
    coded = with_position(coded, ["codes", "_id"], "_place").select(
        "_id", "codes", F.floor((F.col("_place") - 1) / sets_per_task).cast("int").alias("group"))
    named = coded.select("group", F.explode("codes").alias("code")).distinct()
    sets = coded.crossJoin(F.broadcast(index.select("part").distinct()))
    holders = index.join(codes, "item").join(named, "code").select(
        F.col("part").alias("_part"), F.col("group").alias("_group"), "code", "baskets")
    counts = (sets.groupBy("part", "group").cogroup(holders.groupBy("_part", "_group"))
              .applyInArrow(_count_baskets, "_id long, all_of long, any_of long")
              .groupBy("_id").agg(F.sum("all_of").alias("all_of"), F.sum("any_of").alias("any_of")))
    return asked.join(counts, "_id", "left").select(
        "items", F.size("items").alias("size"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("all_of", "any_of")])


def _count_baskets(sets: pa.Table, holders: pa.Table) -> pa.Table:
    """Baskets in one part of the index that hold all, or any, of the items of each set."""
    baskets_of = {}
    if holders.num_rows:
        lists = holders["baskets"].combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        baskets_of = dict(zip(holders["code"].to_pylist(), np.split(lists.flatten().to_numpy(), ends[:-1])))
    nobody = np.zeros(0, np.int32)
    found = np.zeros(BASKETS_PER_PART, np.int32)  # items of the current set in each basket
    path, counts, rows = [], [(0, 0)], []
    for codes, key in sorted(zip(sets["codes"].to_pylist(), sets["_id"].to_pylist())):
        same = next((i for i, (a, b) in enumerate(zip(path, codes)) if a != b), min(len(path), len(codes)))
        for code in path[same:]:
            found[baskets_of.get(code, nobody)] -= 1
        del path[same:], counts[same + 1:]
        for code in codes[same:]:
            path.append(code)
            baskets = baskets_of.get(code, nobody)
            now = found[baskets] + 1
            found[baskets] = now
            counts.append((np.count_nonzero(now == len(path)), counts[-1][1] + np.count_nonzero(now == 1)))
        rows.append((key, *counts[-1]))
    return pa.table(dict(zip(("_id", "all_of", "any_of"), np.array(rows, np.int64).reshape(-1, 3).T)))
