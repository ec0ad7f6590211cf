"""Rules and summaries derived from counted frequent sets.

All operators take a table of frequent sets (items, size, support) that is
downward closed (every subset of a frequent set is in it), which is what the
miners return.  Subsets are reached by equi-joins on the sorted item arrays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.mining import reliable_checkpoint
from cobasket.operators.support import containment_join


def _drop_one(frequent: DataFrame) -> DataFrame:
    """(items of a set, one of its (k-1)-subsets, its support) for sets of 2+ items."""
    return (frequent.where(F.col("size") >= 2)
            .select("items", "support", F.posexplode("items").alias("_p", "_x"))
            .select(F.col("items").alias("super_items"), F.col("support").alias("super_support"),
                    F.filter("items", lambda v, i: i != F.col("_p")).alias("items")))


def closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent sets that no proper superset matches in support.

    Support only falls as a set grows, so checking the supersets with one
    more item is enough.
    """
    matched = (_drop_one(frequent).join(frequent.select("items", "support"), "items")
               .where(F.col("super_support") == F.col("support")).select("items").distinct())
    return frequent.join(matched, "items", "left_anti").select("items", "size", "support")


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent sets contained in no other frequent set (immediate supersets suffice)."""
    covered = _drop_one(frequent).select("items").distinct()
    return frequent.join(covered, "items", "left_anti").select("items", "size", "support")


def association_rules(frequent: DataFrame, n_baskets: int, min_confidence: float = 0.5) -> DataFrame:
    """Rules X -> Y for every frequent F = X ∪ Y with both sides non-empty.

    confidence = support(F) / support(X); lift = confidence * N / support(Y).
    Y starts with one item of F and takes in further, larger ones.  Confidence
    can only fall as X loses items, so a rule below the minimum is not grown.
    """
    known = frequent.select(F.col("items").alias("antecedent"), F.col("support").alias("_sx"))
    conf = F.col("support").cast("double") / F.col("_sx")
    grown = frequent.select(F.col("items").alias("antecedent"), F.array().cast("array<string>").alias("consequent"), "support")
    found = []
    while not found or not found[-1].isEmpty():
        last = F.try_element_at("consequent", F.lit(-1))
        grown = (grown.where(F.size("antecedent") > 1)
                 .select("*", F.explode("antecedent").alias("_moved")).where(last.isNull() | (F.col("_moved") > last))
                 .select(F.array_remove("antecedent", F.col("_moved")).alias("antecedent"),
                         F.array_append("consequent", F.col("_moved")).alias("consequent"), "support")
                 .join(known, "antecedent").withColumn("confidence", conf)
                 .where(F.col("confidence") >= F.lit(min_confidence)))
        found.append(reliable_checkpoint(grown))
        grown = found[-1].drop("_sx", "confidence")
    rules = reduce(DataFrame.unionByName, found)
    return (rules.join(frequent.select(F.col("items").alias("consequent"), F.col("support").alias("_sy")), "consequent")
            .select("antecedent", "consequent", F.col("support").cast("long"), "confidence",
                    (F.col("confidence") * F.lit(float(n_baskets)) / F.col("_sy")).alias("lift")))


def single_item_rules(frequent: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """(antecedent, consequent, confidence) of the rules that predict one item."""
    known = frequent.select("items", "support")
    return (_drop_one(frequent).join(known, "items")
            .select(F.col("items").alias("antecedent"),
                    F.get(F.array_except("super_items", "items"), F.lit(0)).alias("consequent"),
                    (F.col("super_support").cast("double") / F.col("support")).alias("confidence"))
            .where(F.col("confidence") >= min_confidence))


def pair_lift(pairs_table: DataFrame, singles: DataFrame, n_baskets: int) -> DataFrame:
    """Directed confidences and lift of frequent pairs (item_a < item_b).

    ``pairs_table``: business_a, business_b, support.  ``singles``:
    business_id, support.
    """
    sa = singles.select(F.col("business_id").alias("business_a"), F.col("support").alias("_sa"))
    sb = singles.select(F.col("business_id").alias("business_b"), F.col("support").alias("_sb"))
    s = F.col("support").cast("double")
    return (pairs_table.join(sa, "business_a").join(sb, "business_b")
            .select("business_a", "business_b", F.col("support").cast("long"),
                    (s / F.col("_sa")).alias("conf_a_to_b"), (s / F.col("_sb")).alias("conf_b_to_a"),
                    (s * F.lit(float(n_baskets)) / (F.col("_sa") * F.col("_sb"))).alias("lift")))


def rule_recommendations(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """(basket, item) suggested by rules whose antecedent lies inside the basket.

    ``rules`` are those of :func:`single_item_rules`; items already in the
    basket are not suggested.  ``confidence`` is the best such rule's and
    ``rules`` how many there are.
    """
    single = rules.select(F.col("antecedent").alias("items"), F.col("consequent").alias("item"), "confidence")
    holders = containment_join(pairs, single.select("items"))
    suggested = (holders.join(single, "items")
                 .join(pairs.select("basket_id", "item"), ["basket_id", "item"], "left_anti"))
    return (suggested.groupBy("basket_id", "item")
            .agg(F.max("confidence").alias("confidence"), F.count("*").alias("rules")))
