"""Rules, summaries, similarity and sketches over the Nevada review baskets.

All start from the frequent sets of :func:`frequent_business_sets` (user
baskets of Nevada businesses, s = max(5, ceil(N / 200))) or from the same
baskets directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import relative_support_value
from cobasket.operators import rules as rule_ops
from cobasket.operators import sketches
from cobasket.operators.baskets import basket_sizes, count_baskets_value
from cobasket.operators.graph import connected_components
from cobasket.operators.mining import counted_schema, level_wise, reliable_checkpoint
from cobasket.operators.sampling import sampled_itemsets
from cobasket.operators.similarity import approx_jaccard_pairs, jaccard_pairs
from cobasket.operators.support import containment_join
from cobasket.plans.common import load_nv_interactions, user_business_pairs
from cobasket.plans.reviews import frequent_pairs_table, nv_pairs
from cobasket.sources.tables import read_table


def _mined(spark: SparkSession, data_dir: str):
    pairs = nv_pairs(spark, data_dir)
    n = count_baskets_value(pairs)
    s = relative_support_value(n, 200, 5)
    frequent = level_wise(pairs, s) if n else spark.createDataFrame([], counted_schema())
    return pairs, n, s, frequent


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 'reviewed X, also reviewed Y' with confidence >= 0.5, and their lift."""
    _, n, _, frequent = _mined(spark, data_dir)
    return rule_ops.association_rules(frequent, n, 0.5)


def closed_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets that no frequent superset matches in support."""
    return rule_ops.closed_itemsets(_mined(spark, data_dir)[3])


def maximal_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets with no frequent proper superset."""
    return rule_ops.maximal_itemsets(_mined(spark, data_dir)[3])


def pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both directed confidences and the lift of every frequent pair."""
    pairs = nv_pairs(spark, data_dir)
    n = count_baskets_value(pairs)
    s = relative_support_value(n, 200, 5)
    singles = (pairs.groupBy(F.col("item").alias("business_id"))
               .agg(F.count("*").alias("support")))
    return rule_ops.pair_lift(frequent_pairs_table(pairs, s), singles, n)


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses suggested to users by confident one-business rules."""
    pairs, _, _, frequent = _mined(spark, data_dir)
    recs = rule_ops.rule_recommendations(pairs, rule_ops.single_item_rules(frequent, 0.5))
    return recs.select(F.col("basket_id").alias("user_id"), F.col("item").alias("business_id"),
                       "confidence", F.col("rules").cast("long"))


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of businesses with 20+ reviewers whose reviewer sets have Jaccard >= 0.2."""
    reviewers = nv_pairs(spark, data_dir).select(
        F.col("basket_id"), F.col("item"))
    out = jaccard_pairs(reviewers, 0.2, min_size=20)
    return out.select(F.col("item_a").alias("business_a"), F.col("item_b").alias("business_b"),
                      "shared", "jaccard")


def approx_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash candidates verified exactly: every row has Jaccard >= 0.3; >= 90% of 0.5+ found."""
    reviewers = nv_pairs(spark, data_dir)
    out = approx_jaccard_pairs(reviewers, 0.3, 0.5, recall=0.9, confidence=0.99, min_size=20)
    return out.select(F.col("item_a").alias("business_a"), F.col("item_b").alias("business_b"),
                      "jaccard")


def co_review_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of businesses connected through frequent co-reviewed pairs."""
    pairs = nv_pairs(spark, data_dir)
    n = count_baskets_value(pairs)
    if n == 0:
        return spark.createDataFrame([], "business_id string, component string, size bigint")
    edges = frequent_pairs_table(pairs, relative_support_value(n, 200, 5)).select(
        F.col("business_a").alias("src"), F.col("business_b").alias("dst"))
    comps = connected_components(edges)
    return comps.select(F.col("vertex").alias("business_id"), "component", "size")


def pair_support_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly support of every overall frequent pair (years with at least one co-reviewer).

    A basket here is one user's businesses within one year, keyed by user and
    year together, so one containment join counts every pair in every year.
    """
    inter = load_nv_interactions(spark, data_dir, ["review_date"])
    pairs = user_business_pairs(inter)
    n = count_baskets_value(pairs)
    if n == 0:
        return spark.createDataFrame([], "business_a string, business_b string, year int, support bigint")
    frequent = frequent_pairs_table(pairs, relative_support_value(n, 200, 5))
    wanted = frequent.select(F.array("business_a", "business_b").alias("items"))
    yearly = (inter.select(F.concat_ws("|", F.year("review_date").cast("string"), "user_id")
                           .alias("basket_id"), F.col("business_id").alias("item")).distinct())
    matches = containment_join(yearly, wanted)
    return (matches.withColumn("year", F.substring_index("basket_id", "|", 1).cast("int"))
            .groupBy("items", "year").agg(F.count("*").alias("support"))
            .select(F.get("items", 0).alias("business_a"), F.get("items", 1).alias("business_b"),
                    "year", F.col("support").cast("long")))


# Sketches -------------------------------------------------------------------


def approx_business_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business, exact for up to 16,384 of them."""
    reviews = (read_table(spark, data_dir, "reviews", ["business_id", "user_id"])
               .where(F.col("business_id").isNotNull()))
    est = sketches.approx_distinct(reviews, "business_id", "user_id")
    return est.select("business_id", F.col("estimate").alias("reviewers"))


def approx_reviewers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per raw state value (within 3%)."""
    reviews = (read_table(spark, data_dir, "reviews", ["business_id", "user_id"])
               .where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull()))
    states = (read_table(spark, data_dir, "businesses", ["business_id", "state"])
              .where(F.col("state").isNotNull()).distinct())
    joined = reviews.join(states, "business_id")
    est = sketches.approx_distinct(joined, "state", "user_id")
    return est.select("state", F.col("estimate").alias("reviewers"))


def heavy_hitter_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with at least 1% of review rows, estimated within 0.1% of all rows."""
    reviews = read_table(spark, data_dir, "reviews", ["business_id"])
    hh = sketches.heavy_hitters(reviews, "business_id", fraction=0.01, error=0.0005)
    return hh.select("business_id", F.col("estimate").alias("reviews"))


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket-size quantiles (rank error <= 0.0001 N) and the exact largest size."""
    sizes = basket_sizes(nv_pairs(spark, data_dir))
    qs = [0.5, 0.9, 0.99, 0.999]
    row = sizes.agg(F.percentile_approx("n_items", qs, 10000).alias("v"),
                    F.max("n_items").alias("m"))
    return (row.select(F.posexplode("v").alias("_i", "value"), "m")
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
                    F.col("value").cast("int"), F.col("m").cast("int").alias("max_size")))


def approx_pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min over-estimates of co-review counts for every frequent pair.

    Every unordered pair of every basket goes into a sketch of width
    ceil(e / 0.0005) and depth ceil(ln 100); an estimate is never below the
    true count and exceeds it by more than 0.0005 P with probability <= 1%.
    """
    pairs = reliable_checkpoint(nv_pairs(spark, data_dir))
    n = count_baskets_value(pairs)
    if n == 0:
        return spark.createDataFrame([], "business_a string, business_b string, estimate bigint")
    width, depth = sketches.count_min_dimensions(0.0005, 0.01)
    sketch = sketches.pair_sketch(pairs, width, depth)
    frequent = frequent_pairs_table(pairs, relative_support_value(n, 200, 5))
    queries = frequent.select(F.col("business_a").alias("a"), F.col("business_b").alias("b"))
    return sketches.pair_estimates(sketch, queries, width, depth).select(
        F.col("a").alias("business_a"), F.col("b").alias("business_b"), F.col("estimate").cast("long"))


def approx_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets estimated from a sample of the baskets, supports within 10%."""
    pairs = nv_pairs(spark, data_dir)
    n = count_baskets_value(pairs)
    if n == 0:
        return spark.createDataFrame([], counted_schema())
    return sampled_itemsets(pairs, relative_support_value(n, 200, 5))
