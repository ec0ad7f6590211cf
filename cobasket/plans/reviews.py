"""Jobs over the structured ``reviews`` and ``businesses`` tables.

Interactions are review rows with both ids whose business has a directory
row with state exactly ``NV``.  A user's basket is the set of distinct
businesses they reviewed; repeated rows, later versions and repeat reviews
add nothing.  Most jobs mine with ``s = max(5, ceil(N / 200))`` over the
``N`` user baskets.  Every function takes ``(spark, data_dir)``, where
``data_dir`` holds the Parquet tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import relative_support_value
from cobasket.operators import candidates as cand_ops
from cobasket.operators import report as report_ops
from cobasket.operators.baskets import (basket_sizes, build_baskets,
                                        chunk_by_last_character, count_baskets_value,
                                        filter_basket_size)
from cobasket.operators.mining import DEFAULT_SPLIT_WIDTH, counted_schema, level_wise, reliable_checkpoint
from cobasket.operators.son import (chunk_frequent_itemsets as chunk_frequent,
                                    chunk_thresholds as chunk_threshold_table,
                                    son_candidates, with_chunk)
from cobasket.operators.support import containment_join
from cobasket.plans.common import (business_user_pairs, load_nv_interactions,
                                   mine_relative, mine_relative_by, user_business_pairs)
from cobasket.session import job_dir
from cobasket.sources.tables import read_table, table_path


def nv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, Nevada business) pairs as ``basket_id``/``item``."""
    return user_business_pairs(load_nv_interactions(spark, data_dir))


def _nv_setup(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int]:
    pairs = nv_pairs(spark, data_dir)
    n = count_baskets_value(pairs)
    return pairs, n, relative_support_value(n, 200, 5)


def nv_user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: the distinct Nevada businesses they reviewed, sorted."""
    baskets = build_baskets(nv_pairs(spark, data_dir))
    return baskets.select(F.col("basket_id").alias("user_id"), "items", "n_items")


def business_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers of every Nevada business: the size-1 supports, unthresholded."""
    pairs = nv_pairs(spark, data_dir)
    return (pairs.groupBy(F.col("item").alias("business_id"))
            .agg(F.count("*").cast("long").alias("support")))


def basket_counts_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per chunk (last code point of the user id mod 2) and in total (chunk null)."""
    users = nv_pairs(spark, data_dir).select("basket_id").distinct()
    chunked = users.select(chunk_by_last_character("basket_id", 2).alias("chunk"))
    return (chunked.rollup("chunk").agg(F.count("*").alias("baskets"))
            .select(F.col("chunk").cast("int"), F.col("baskets").cast("long")))


def chunk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk: N_c and the equal, proportional and floor thresholds for two chunks."""
    pairs, n, s = _nv_setup(spark, data_dir)
    return chunk_threshold_table(with_chunk(pairs, None, 2), s, 2)


def active_user_baskets(spark: SparkSession, data_dir: str, t: int = 10) -> DataFrame:
    """Baskets of users with strictly more than ``t`` distinct Nevada businesses."""
    kept = filter_basket_size(nv_pairs(spark, data_dir), t)
    return build_baskets(kept).select(F.col("basket_id").alias("user_id"), "items", "n_items")


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users per basket size."""
    sizes = basket_sizes(nv_pairs(spark, data_dir))
    return (sizes.groupBy("n_items").agg(F.count("*").cast("long").alias("baskets"))
            .select(F.col("n_items").cast("int"), "baskets"))


def frequent_business_sets(spark: SparkSession, data_dir: str,
                           split_width: int = DEFAULT_SPLIT_WIDTH) -> DataFrame:
    """Every set of Nevada businesses co-reviewed by at least s = max(5, ceil(N / 200)) users."""
    return mine_relative(nv_pairs(spark, data_dir), 200, 5, split_width)


def frequent_reviewer_sets(spark: SparkSession, data_dir: str,
                           split_width: int = DEFAULT_SPLIT_WIDTH) -> DataFrame:
    """Sets of users who reviewed at least s = max(10, ceil(N / 100)) common Nevada businesses.

    The baskets are businesses; the hot business makes one very wide basket,
    which the miner salts over several tasks and counts in full.
    """
    pairs = business_user_pairs(load_nv_interactions(spark, data_dir))
    return mine_relative(pairs, 100, 10, split_width)


def frequent_business_sets_active(spark: SparkSession, data_dir: str, t: int = 10) -> DataFrame:
    """Frequent sets over users with more than ``t`` distinct businesses, s = max(5, ceil(N / 50))."""
    return mine_relative(filter_basket_size(nv_pairs(spark, data_dir), t), 50, 5)


def frequent_pairs_table(pairs: DataFrame, s: int) -> DataFrame:
    """The frequent 2-sets as (business_a, business_b, support)."""
    mined = level_wise(pairs, s, max_size=2)
    return mined.where(F.col("size") == 2).select(
        F.get("items", 0).alias("business_a"), F.get("items", 1).alias("business_b"),
        "support")


def frequent_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of Nevada businesses co-reviewed by at least s = max(5, ceil(N / 200)) users."""
    pairs, n, s = _nv_setup(spark, data_dir)
    if n == 0:
        return spark.createDataFrame([], "business_a string, business_b string, support bigint")
    return frequent_pairs_table(pairs, s)


def high_rating_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets of Nevada businesses that the same users rated four stars or more."""
    inter = load_nv_interactions(spark, data_dir, ["stars"]).where(F.col("stars") >= 4)
    return mine_relative(user_business_pairs(inter), 200, 5)


def frequent_business_sets_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent Nevada business sets per year of writing, s_year = max(5, ceil(N_year / 200))."""
    inter = (load_nv_interactions(spark, data_dir, ["review_date"])
             .withColumn("year", F.year("review_date").cast("int")))
    pairs = user_business_pairs(inter, ["year"])
    return mine_relative_by(pairs, ["year"], 200, 5)


def frequent_business_sets_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent business sets within each city, s_city = max(5, ceil(N_city / 50)).

    A business belongs to every city any of its directory rows names (exact
    text); all states are included.
    """
    reviews = (read_table(spark, data_dir, "reviews", ["user_id", "business_id"])
               .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()))
    cities = (read_table(spark, data_dir, "businesses", ["business_id", "city"])
              .where(F.col("city").isNotNull()).distinct())
    pairs = user_business_pairs(reviews.join(cities, "business_id"), ["city"])
    return mine_relative_by(pairs, ["city"], 50, 5)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets of category names per reviewer, all states, s = max(5, ceil(N / 10))."""
    reviews = (read_table(spark, data_dir, "reviews", ["user_id", "business_id"])
               .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()))
    cats = (read_table(spark, data_dir, "businesses", ["business_id", "categories"])
            .select("business_id", F.explode("categories").alias("category"))
            .where(F.col("category").isNotNull()).distinct())
    joined = reviews.join(cats, "business_id")
    pairs = joined.select(F.col("user_id").alias("basket_id"),
                          F.col("category").alias("item")).distinct()
    return mine_relative(pairs, 10, 5)


# Candidate generation and SON ----------------------------------------------


def _frequent_pairs_level(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, n, s = _nv_setup(spark, data_dir)
    if n == 0:
        return spark.createDataFrame([], "items array<string>")
    mined = level_wise(pairs, s, max_size=2)
    return mined.where(F.col("size") == 2).select("items")


def pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair of frequent single businesses, co-reviewed or not."""
    pairs, n, s = _nv_setup(spark, data_dir)
    singles = (pairs.groupBy("item").agg(F.count("*").alias("support"))
               .where(F.col("support") >= s).select("item"))
    return cand_ops.pair_candidates(singles).select(
        F.col("item_a").alias("business_a"), F.col("item_b").alias("business_b"))


def prefix_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-3 candidates from frequent pairs sharing their first item."""
    return cand_ops.prefix_candidates(_frequent_pairs_level(spark, data_dir))


def overlap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-3 candidates from any two frequent pairs sharing one item."""
    return cand_ops.overlap_candidates(_frequent_pairs_level(spark, data_dir))


def subset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 3-subset of the businesses that survive in some frequent pair."""
    return cand_ops.subset_candidates(_frequent_pairs_level(spark, data_dir), 3)


def surviving_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that belong to at least one frequent pair."""
    return (cand_ops.surviving_items(_frequent_pairs_level(spark, data_dir))
            .select(F.col("item").alias("business_id")))


def _son(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    pairs, n, s = _nv_setup(spark, data_dir)
    if n == 0:
        return spark.createDataFrame([], "items array<string>, size int")
    return son_candidates(pairs, s, n=2, policy=policy)


def son_candidates_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """SON pass-1 candidates for two chunks with threshold ceil(s / 2)."""
    return _son(spark, data_dir, "equal")


def son_candidates_proportional(spark: SparkSession, data_dir: str) -> DataFrame:
    """SON pass-1 candidates for two chunks with threshold ceil(s * N_c / N)."""
    return _son(spark, data_dir, "proportional")


def son_candidates_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """SON pass-1 candidates for two chunks with threshold max(1, floor(s / 2))."""
    return _son(spark, data_dir, "floor")


def chunk_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk, every set frequent within it at ceil(s / 2), with its chunk support."""
    pairs, n, s = _nv_setup(spark, data_dir)
    if n == 0:
        return spark.createDataFrame([], "chunk int, items array<string>, size int, support bigint")
    return chunk_frequent(pairs, s, n=2, policy="equal")


def basket_pair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, frequent pair) for every user whose basket holds both businesses."""
    pairs, n, s = _nv_setup(spark, data_dir)
    if n == 0:
        return spark.createDataFrame([], "user_id string, business_a string, business_b string")
    level2 = level_wise(pairs, s, max_size=2).where(F.col("size") == 2).select("items")
    matches = containment_join(pairs, level2)
    return matches.select(F.col("basket_id").alias("user_id"),
                          F.get("items", 0).alias("business_a"),
                          F.get("items", 1).alias("business_b"))


# Views of the mined result --------------------------------------------------


def max_itemset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the largest frequent business set, or 0."""
    return report_ops.max_itemset_size(frequent_business_sets(spark, data_dir))


def itemsets_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent business sets grouped into one row per size."""
    return report_ops.group_by_size(frequent_business_sets(spark, data_dir))


def ordered_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent set with its position in report order and its label."""
    return report_ops.order_itemsets(frequent_business_sets(spark, data_dir))


def top_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most supported frequent sets of two or more businesses."""
    return report_ops.top_itemsets(frequent_business_sets(spark, data_dir), 100, 2)


def frequent_sets_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines: SON candidates (equal split) and the frequent sets, level by level."""
    pairs = reliable_checkpoint(nv_pairs(spark, data_dir))  # read by both passes and by the count
    n = count_baskets_value(pairs)
    if n == 0:
        empty = spark.createDataFrame([], counted_schema())
        return report_ops.report_lines(empty, empty)
    s = relative_support_value(n, 200, 5)
    candidates = son_candidates(pairs, s, n=2, policy="equal")
    frequent = level_wise(pairs, s)
    return report_ops.report_lines(candidates, frequent)


def frequent_sets_report(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Write the report as one text file (replacing an earlier one) and return its lines."""
    lines = frequent_sets_report_lines(spark, data_dir)
    path = output_dir or job_dir(spark, "frequent_sets_report", table_path(data_dir, "reviews"))
    report_ops.write_report(lines, path)
    return lines
