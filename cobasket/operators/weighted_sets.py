"""Sets of items by what they are worth instead of by how many baskets hold them.

Each item has a value in each basket.  The worth of a set in a basket that
holds all of it is the sum of its items' values, or the least of them, and its
weight is the total over these baskets.

Under sums a set can outweigh its own subsets, so the weight cannot tell which
sets are worth extending.  The bound can: what a set and all later items of the
same baskets are worth together.  No extension of the set weighs more.  Under
the least value every extension weighs less, and the weight is its own bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobasket.operators.mining import reliable_checkpoint, semi_join_stored

#: Sums of the same values in another order may differ by this part.
ROUNDING = 1e-9


def weighted_sets(values: DataFrame, min_weight: float, worth: str = "sum") -> DataFrame:
    """(items, size, baskets, weight) of every set that weighs at least ``min_weight``, which is above 0.

    ``values`` has one row (basket_id, item, value) for each item of a basket,
    with a value above 0.  ``worth`` is ``sum`` or ``least``.  Items that no
    such set can hold are dropped first; what is left of a basket stays in one row.
    """
    if worth not in ("sum", "least"):
        raise ValueError("worth must be 'sum' or 'least'")
    least = worth == "least"
    enough = min_weight * (1 - ROUNDING)
    basket = Window.partitionBy("basket_id")
    most = F.col("value") if least else F.sum("value").over(basket)
    values = reliable_checkpoint(values.select("basket_id", "item", "value", most.alias("most")))
    useful = values.groupBy("item").agg(F.sum("most").alias("most")).where(F.col("most") >= enough)
    rest = F.sum("value").over(basket.orderBy(F.desc("item")))
    kept = values.join(useful.select("item"), "item", "left_semi").select(
        "basket_id", F.struct("item", "value", rest.alias("rest")).alias("i"))
    whole = kept.groupBy("basket_id").agg(F.sort_array(F.collect_list("i")).alias("tail"))
    rows = whole.select(F.array().cast("array<string>").alias("items"), F.lit(None).cast("double").alias("value"), "tail")
    levels = []
    while True:
        added = F.col("_next.value")
        value = F.least("value", added) if least else F.coalesce("value", F.lit(0.0)) + added
        rows = reliable_checkpoint(
            rows.select("items", "value", "tail", F.posexplode("tail").alias("_p", "_next")).select(
                F.concat("items", F.array("_next.item")).alias("items"), value.alias("value"),
                F.slice("tail", F.col("_p") + 2, F.size("tail")).alias("tail")))
        bound = F.col("value") if least else F.col("value") + F.coalesce(F.get("tail", F.lit(0))["rest"], F.lit(0.0))
        found = reliable_checkpoint(rows.groupBy("items").agg(
            F.count("*").alias("baskets"), F.sum("value").alias("weight"), F.sum(bound).alias("bound")))
        levels.append(found.where(F.col("weight") >= min_weight))
        further = found.where(F.col("bound") >= enough).select("items")
        if further.isEmpty():
            break
        rows = semi_join_stored(rows.where(F.size("tail") > 0), further, ["items"])
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select("items", F.size("items").alias("size"), "baskets", "weight")
