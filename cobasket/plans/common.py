"""Shared steps of the jobs: Nevada interactions, thresholds and mining calls."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import relative_support, relative_support_value
from cobasket.operators.baskets import count_baskets, count_baskets_value
from cobasket.operators.mining import DEFAULT_SPLIT_WIDTH, level_wise
from cobasket.sources.tables import read_table

NV = "NV"


def state_interactions(reviews: DataFrame, businesses: DataFrame, state: str = NV,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Review rows with both ids whose business has a directory row with ``state`` exactly.

    A business listed several times still counts once (semi-join on the
    distinct ids), and the comparison is case and space sensitive.
    """
    ids = businesses.where(F.col("state") == F.lit(state)).select("business_id")
    return (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .select("user_id", "business_id", *extra)
            .join(ids, "business_id", "left_semi"))


def load_nv_interactions(spark: SparkSession, data_dir: str,
                         extra: Sequence[str] = ()) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews", ["user_id", "business_id", *extra])
    businesses = read_table(spark, data_dir, "businesses", ["business_id", "state"])
    return state_interactions(reviews, businesses, NV, extra)


def user_business_pairs(interactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Case 1 orientation: a user's basket of businesses."""
    return interactions.select(*by, F.col("user_id").alias("basket_id"),
                               F.col("business_id").alias("item")).distinct()


def business_user_pairs(interactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Case 2 orientation: a business's basket of users."""
    return interactions.select(*by, F.col("business_id").alias("basket_id"),
                               F.col("user_id").alias("item")).distinct()


def mine_relative(pairs: DataFrame, divisor: int, minimum: int,
                  split_width: int = DEFAULT_SPLIT_WIDTH,
                  admit: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Mine with s = max(minimum, ceil(N / divisor)); empty when there are no baskets."""
    return level_wise(pairs, lambda n: relative_support_value(n, divisor, minimum),
                      split_width=split_width, admit=admit)


def mine_relative_by(pairs: DataFrame, by: Sequence[str], divisor: int, minimum: int,
                     split_width: int = DEFAULT_SPLIT_WIDTH) -> DataFrame:
    """Mine each group with its own s = max(minimum, ceil(N_group / divisor))."""
    thresholds = (count_baskets(pairs, by)
                  .select(*by, relative_support(F.col("baskets"), divisor, minimum)
                          .alias("min_support")))
    return level_wise(pairs, thresholds, by=by, split_width=split_width)


def nv_threshold(pairs: DataFrame) -> tuple[int, int]:
    """(N, s) with s = max(5, ceil(N / 200)) for the Nevada business jobs."""
    n = count_baskets_value(pairs)
    return n, relative_support_value(n, 200, 5)
