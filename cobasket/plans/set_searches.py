"""Searches for sets of businesses, brands or categories that go beyond a minimum support."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.baskets import build_baskets, count_baskets
from cobasket.operators.mining import level_wise, reliable_checkpoint
from cobasket.operators.set_index import look_up_sets, set_index
from cobasket.operators.support import itemset_support
from cobasket.operators.weighted_sets import weighted_sets
from cobasket.plans.common import NV, mine_relative, state_interactions, user_business_pairs
from cobasket.plans.reviews import nv_pairs
from cobasket.session import job_dir
from cobasket.sources.review_feed import parsed_rows, read_review_lines, with_parsed
from cobasket.sources.sinks import read_latest, write_next_version
from cobasket.sources.tables import read_table, table_path

COUNTED_SETS = "items array<string>, size int"


def store_business_index(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Index the reviewers of every Nevada business as a new version of a stored table, ordered by business."""
    table = index_dir or job_dir(spark, "business_index", table_path(data_dir, "reviews"))
    index = set_index(nv_pairs(spark, data_dir))
    write_next_version(index.repartitionByRange("item", "part").sortWithinPartitions("item", "part"), table)
    return read_latest(spark, table)


def business_set_lookup(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """How many users reviewed all, or any, of the Nevada businesses that each user of the feed names.

    The index is stored first; the answers come from it and not from the reviews.
    """
    index = store_business_index(spark, data_dir, index_dir)
    feed = parsed_rows(with_parsed(read_review_lines(spark, data_dir)))
    businesses = read_table(spark, data_dir, "businesses", ["business_id", "state"])
    asked = build_baskets(user_business_pairs(state_interactions(feed, businesses)))
    return look_up_sets(index, asked)


def revenue_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of part brands that bring in at least a 300th of all revenue in the orders that hold all of them."""
    lines = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey", "l_extendedprice", "l_discount"])
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_brand"]).where("p_brand IS NOT NULL")
    revenue = (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("double")
    sold = (lines.join(part, F.col("l_partkey") == F.col("p_partkey"))
            .select(F.col("l_orderkey").alias("basket_id"), F.col("p_brand").alias("item"), revenue.alias("value"))
            .where((F.col("value") > 0) & (F.col("value") < float("inf")))
            .groupBy("basket_id", "item").agg(F.sum("value").alias("value")))
    sold = reliable_checkpoint(sold)
    total = sold.agg(F.sum("value")).first()[0]
    if total is None:
        return spark.createDataFrame([], f"{COUNTED_SETS}, orders bigint, revenue double")
    return weighted_sets(sold, total / 300).select(
        "items", "size", F.col("baskets").alias("orders"), F.col("weight").alias("revenue"))


def state_contrast_sets(spark: SparkSession, data_dir: str, states: tuple[str, str] = (NV, "AZ")) -> DataFrame:
    """Sets of categories that reviewers in one state hold clearly more often than those in the other.

    The shares differ by at least a tenth, so one of them is a tenth or more:
    only sets that frequent in a state have to be counted in the other.
    """
    reviews = (read_table(spark, data_dir, "reviews", ["user_id", "business_id"])
               .where("user_id IS NOT NULL AND business_id IS NOT NULL").distinct())
    categories = (read_table(spark, data_dir, "businesses", ["business_id", "state", "categories"])
                  .where(F.col("state").isin(*states))
                  .select("business_id", "state", F.explode("categories").alias("item")).where("item IS NOT NULL").distinct())
    pairs = reliable_checkpoint(reviews.join(categories, "business_id")
                                .select("state", F.col("user_id").alias("basket_id"), "item").distinct())
    baskets = {r.state: r.baskets for r in count_baskets(pairs, ["state"]).collect()}
    if len(baskets) < 2:
        return spark.createDataFrame(
            [], f"{COUNTED_SETS}, nv_support bigint, az_support bigint, difference double, chi_square double")
    frequent = reduce(DataFrame.unionByName, (
        level_wise(pairs.where(F.col("state") == state), lambda n: -(-n // 10))
        .select(F.lit(state).alias("state"), "items", "support") for state in baskets))
    both = frequent.select("items").distinct().withColumn("state", F.explode(F.array(*map(F.lit, states))))
    others = itemset_support(pairs, both.join(frequent, ["state", "items"], "left_anti"), by=["state"])
    first, second = (F.sum(F.when(F.col("state") == s, F.col("support")).otherwise(0)) for s in states)
    counted = (frequent.unionByName(others.select("state", "items", "support"))
               .groupBy("items").agg(first.alias("nv_support"), second.alias("az_support")))
    n, m = (baskets[s] for s in states)
    a, c = F.col("nv_support"), F.col("az_support")
    exact = [F.lit(v).cast("decimal(18,0)") for v in (n, m)]
    apart = F.abs(a.cast("decimal(18,0)") * exact[1] - c.cast("decimal(18,0)") * exact[0])
    a, c = a.cast("double"), c.cast("double")
    chi = (n + m) * F.pow(a * (m - c) - c * (n - a), F.lit(2)) / (float(n) * m * (a + c) * (n + m - a - c))
    return (counted.where(apart * 10 >= exact[0] * exact[1])
            .select("items", F.size("items").alias("size"), "nv_support", "az_support",
                    (a / n - c / m).alias("difference"), chi.alias("chi_square"))
            .where("chi_square >= 10.83"))


def mixed_level_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets that mix Nevada businesses with categories and cities, for at least a 20th of the users.

    A set with a business and its own category or city says no more than one
    without the latter, so neither it nor any larger one is built.
    """
    businesses = read_table(spark, data_dir, "businesses", ["business_id", "state", "city", "categories"])
    reviews = read_table(spark, data_dir, "reviews", ["user_id", "business_id"])
    rows = businesses.where(F.col("state") == NV)
    named = F.transform(F.coalesce("categories", F.array()), lambda c: F.concat(F.lit("category:"), c))
    above = reliable_checkpoint(
        rows.select(F.concat(F.lit("business:"), "business_id").alias("item"), "business_id",
                    F.explode(F.concat(named, F.array(F.concat(F.lit("city:"), "city")))).alias("level"))
        .where("level IS NOT NULL").distinct())
    seen = user_business_pairs(state_interactions(reviews, businesses)).withColumnRenamed("item", "business_id")
    pairs = (seen.select("basket_id", F.concat(F.lit("business:"), "business_id").alias("item"))
             .unionByName(seen.join(above, "business_id").select("basket_id", F.col("level").alias("item"))))

    def without_own_levels(sets: DataFrame) -> DataFrame:
        obvious = (sets.select("items", F.explode("items").alias("item")).join(above, "item")
                   .where(F.array_contains("items", F.col("level"))).select("items").distinct())
        return sets.join(obvious, "items", "left_anti")

    return mine_relative(pairs, 20, 5, admit=without_own_levels)
