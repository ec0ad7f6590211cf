"""Interactions, pairs and baskets.

A *pair* row is ``(basket_id, item)``: one item seen in one basket.  A
*basket* is the set of distinct items sharing a ``basket_id``.  The mining
operators work on distinct pair rows rather than on collected arrays, so a
basket holding a large share of all rows is never gathered into one row or
one task; :func:`build_baskets` exists for jobs whose result is the basket
itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_attribute(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join; duplicates on either side multiply.

    No broadcast hint: Spark broadcasts the dimension only when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
    execution splits a skewed key on the fact side otherwise.
    """
    return fact.join(dim, key, "inner")


def orient_pairs(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Rename two columns to ``basket_id``/``item`` as strings (either orientation)."""
    return df.select(F.col(basket_col).cast("string").alias("basket_id"),
                     F.col(item_col).cast("string").alias("item"))


def distinct_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop null ids and repeated interactions, so each counts once."""
    return (pairs.where(F.col("basket_id").isNotNull() & F.col("item").isNotNull())
            .select(*by, "basket_id", "item").distinct())


def build_baskets(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per basket: ``items`` sorted by code point and ``n_items``."""
    return (pairs.groupBy(*by, "basket_id")
            .agg(F.array_sort(F.collect_set("item")).alias("items"))
            .withColumn("n_items", F.size("items").cast("int")))


def basket_sizes(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of distinct items per basket, without collecting the items."""
    return (distinct_pairs(pairs, by).groupBy(*by, "basket_id")
            .agg(F.count("*").cast("int").alias("n_items")))


def filter_basket_size(pairs: DataFrame, min_exclusive: int, by: Sequence[str] = (),
                       most: int | None = None) -> DataFrame:
    """Pairs of baskets holding strictly more than ``min_exclusive`` distinct items, and at most ``most``."""
    pairs = distinct_pairs(pairs, by)
    big = (pairs.groupBy(*by, "basket_id").agg(F.count("*").alias("_w"))
           .where(F.col("_w") > min_exclusive))
    if most is not None:
        big = big.where(F.col("_w") <= most)
    return pairs.join(big.select(*by, "basket_id"), [*by, "basket_id"], "left_semi")


def count_baskets(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of distinct baskets, per group when ``by`` is given (column ``baskets``)."""
    return (pairs.select(*by, "basket_id").distinct().groupBy(*by)
            .agg(F.count("*").alias("baskets")))


def count_baskets_value(pairs: DataFrame) -> int:
    """Number of distinct baskets, as a driver-side integer."""
    return int(pairs.agg(F.countDistinct("basket_id")).first()[0])


def chunk_by_last_character(basket_col: str = "basket_id", n: int = 2) -> Column:
    """Chunk of a basket: code point of the last character of its id, mod ``n``."""
    from cobasket.functions.itemsets import last_code_point
    return F.pmod(last_code_point(basket_col), F.lit(n)).cast("int")


def extract_interactions(fact: DataFrame, dim: DataFrame, key: str, user: str,
                         col: str, value) -> DataFrame:
    """One (user, key) row per fact row whose dimension row has ``col == value``.

    Both sides are joined as they are, so repeated fact rows and repeated
    dimension rows multiply; nothing is deduplicated.
    """
    matching = filter_attribute(dim, col, value).select(key)
    return join_dimension(fact.select(user, key), matching, key).select(user, key)
