"""What reviewers do beyond reviewing together: order, follow-up, chance and density.

All jobs start from the Nevada interactions and, where they need a minimum
support, use s = max(5, ceil(N / 200)) for N baskets.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import relative_support_value
from cobasket.operators.bursts import bursts
from cobasket.operators.graph import dense_core
from cobasket.operators.mining import counted_schema, level_wise, reliable_checkpoint
from cobasket.operators.rules import single_item_rules
from cobasket.operators.sequences import frequent_sequences
from cobasket.operators.support import containment_join
from cobasket.plans.common import load_nv_interactions, nv_threshold, user_business_pairs
from cobasket.plans.feed_jobs import latest_versions
from cobasket.plans.reviews import frequent_pairs_table, nv_pairs
from cobasket.sources.tables import read_table

BACKTEST_START = "2022-01-01"


def dense_review_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest set of pairs in which each user and each business keeps 4 partners."""
    pairs = load_nv_interactions(spark, data_dir).distinct()
    return dense_core(pairs, "user_id", "business_id", 4).select(
        "user_id", "business_id", F.col("user_id_degree").alias("user_businesses"),
        F.col("business_id_degree").alias("business_users"))


def log10_chance(common: int, a: int, b: int, n: int) -> float:
    """log10 of the chance that ``b`` of ``n`` baskets, drawn at random, hit ``a`` marked ones ``common`` times or more.

    ``common`` must exceed the expected a * b / n.  From there on the terms of
    the sum only fall, so it ends when they no longer matter.
    """
    def log_choose(x: int, y: int) -> float:
        return math.lgamma(x + 1) - math.lgamma(y + 1) - math.lgamma(x - y + 1)

    first = log_choose(a, common) + log_choose(n - a, b - common) - log_choose(n, b)
    total = term = 1.0
    for i in range(common, min(a, b)):
        term *= (a - i) * (b - i) / ((i + 1) * (n - a - b + i + 1))
        total += term
        if term < 1e-17 * total:
            break
    return (first + math.log(total)) / math.log(10)


def significant_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent pairs that meet more often than chance explains, at 0.05 over all pairs tested."""
    pairs = nv_pairs(spark, data_dir)
    n, s = nv_threshold(pairs)
    singles = pairs.groupBy("item").agg(F.count("*").alias("baskets"))
    businesses = singles.count()
    tested = max(businesses * (businesses - 1) // 2, 1)

    @F.pandas_udf("double")
    def chance(common: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([log10_chance(int(k), int(x), int(y), n) for k, x, y in zip(common, a, b)],
                         dtype="float64")

    # At or below the expected number the chance is at least a half.
    return (frequent_pairs_table(pairs, s)
            .join(singles.select(F.col("item").alias("business_a"), F.col("baskets").alias("a")), "business_a")
            .join(singles.select(F.col("item").alias("business_b"), F.col("baskets").alias("b")), "business_b")
            .withColumn("expected", F.col("a").cast("double") * F.col("b") / F.lit(float(max(n, 1))))
            .where(F.col("support") > F.col("expected"))
            .withColumn("log10_p", chance("support", "a", "b"))
            .where(F.col("log10_p") <= math.log10(0.05 / tested))
            .select("business_a", "business_b", "support", "expected", "log10_p"))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules mined from reviews before 2022, and how often later reviews bear them out.

    A rule is tested on users who reviewed its antecedent but not its
    consequent before 2022, and anything at all later.  ``base_rate`` is the
    same share without the antecedent.
    """
    interactions = load_nv_interactions(spark, data_dir, ["review_date"])
    is_early = F.col("review_date") < F.lit(BACKTEST_START).cast("timestamp_ntz")
    early = user_business_pairs(interactions.where(is_early))
    late = user_business_pairs(interactions.where(~is_early)).withColumn("hit", F.lit(1))
    n, s = nv_threshold(early)
    frequent = level_wise(early, s) if n else spark.createDataFrame([], counted_schema())
    rules = single_item_rules(frequent, 0.5)

    returning = early.join(late, "basket_id", "left_semi")
    users = returning.select("basket_id").distinct().count()
    new_late = late.join(early, ["basket_id", "item"], "left_anti").join(returning, "basket_id", "left_semi")
    base = (returning.groupBy("item").agg(F.count("*").alias("had"))
            .join(new_late.groupBy("item").agg(F.count("*").alias("gained")), "item", "full_outer")
            .select(F.col("item").alias("consequent"),
                    (F.lit(users) - F.coalesce("had", F.lit(0))).alias("candidates"),
                    F.coalesce("gained", F.lit(0)).alias("gained")))
    holders = containment_join(returning, rules.select(F.col("antecedent").alias("items")))
    outcomes = (holders.withColumnRenamed("items", "antecedent")
                .join(rules.select("antecedent", F.col("consequent").alias("item")), "antecedent")
                .join(early, ["basket_id", "item"], "left_anti")
                .join(late, ["basket_id", "item"], "left")
                .groupBy("antecedent", F.col("item").alias("consequent"))
                .agg(F.count("*").alias("tested"), F.count("hit").alias("hits")))
    return (rules.join(outcomes, ["antecedent", "consequent"], "left").join(base, "consequent", "left")
            .select("antecedent", "consequent", "confidence",
                    F.coalesce("tested", F.lit(0)).cast("long").alias("tested"),
                    F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
                    F.try_divide("hits", "tested").alias("hit_rate"),
                    F.try_divide(F.coalesce("gained", F.lit(0)), F.coalesce("candidates", F.lit(users)))
                    .alias("base_rate")))


def frequent_business_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of businesses that at least s users followed, of any length."""
    events = load_nv_interactions(spark, data_dir, ["review_date"]).select(
        F.col("user_id").alias("basket_id"), F.col("business_id").alias("item"), F.col("review_date").alias("at"))
    n = events.select("basket_id").distinct().count()
    return frequent_sequences(events, relative_support_value(n, 200, 5))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a business received far more reviews than it usually does.

    The usual rate is that of all days between the first and the last review of
    any business; each review counts once, in its current version.
    """
    reviews = read_table(spark, data_dir, "reviews", ["review_id", "ingested_at", "business_id", "review_date"])
    daily = reliable_checkpoint(
        latest_versions(reviews, ["business_id", "review_date"]).where("business_id IS NOT NULL")
        .groupBy("business_id", F.col("review_date").cast("date").alias("day")).agg(F.count("*").alias("events")))
    span = daily.agg(F.datediff(F.max("day"), F.min("day")) + 1).first()[0] or 1
    return bursts(daily, "business_id", span).withColumnRenamed("events", "reviews")
