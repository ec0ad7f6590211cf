"""Model jobs: held-out accuracy and well-formed recommendations."""

import math
import os
import random

from pyspark.sql import functions as F

from cobasket.plans import models
from cobasket.plans.common import load_nv_interactions


def held_out_rates(scored):
    test = scored.where(F.col("split") == "test")
    n = test.count()
    assert n > 0
    accuracy = test.where(F.col("stars") == F.col("predicted_stars")).count() / n
    majority = test.groupBy("stars").count().agg(F.max("count")).first()[0] / n
    return n, accuracy, majority


def test_classifier_learns_stars_from_telling_words(spark):
    # Made-up reviews: each rating has its own telling words among shared filler.
    rng = random.Random(7)
    filler = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(3000):
        stars = rng.choice([1, 2, 3, 4, 5, 5, 5])
        words = rng.sample(filler, 8) + [f"tell{stars}{rng.randrange(5)}" for _ in range(2)]
        rng.shuffle(words)
        rows.append((f"r{i}", " ".join(words), stars))
    labelled = spark.createDataFrame(rows, "review_id string, text string, stars int")
    n, accuracy, majority = held_out_rates(models.star_classifier(labelled, "review_id").cache())
    assert accuracy > majority + 0.2


def test_classifier_is_no_worse_than_majority_on_reviews(spark, data_root):
    # The review texts here carry no signal about the stars, so the tuned model must
    # not overfit below the majority rate (allowing three standard errors).
    scored = models.review_stars_classifier(spark, os.path.join(data_root, "sf0.01")).cache()
    n, accuracy, majority = held_out_rates(scored)
    assert accuracy >= majority - 3 * math.sqrt(majority * (1 - majority) / n)


def test_notes_are_rated_better_than_by_the_majority(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scored = models.note_star_ratings(spark, d).cache()
    n, accuracy, majority = held_out_rates(scored)
    assert accuracy > majority + 2 * math.sqrt(majority * (1 - majority) / n)
    notes = spark.read.parquet(os.path.join(d, "rated_notes.parquet")).where("text is not null")
    assert scored.count() == notes.count()
    assert scored.where("split = 'unrated'").count() == notes.where("stars is null").count() > 0
    assert scored.where("predicted_stars between 1 and 5").count() == scored.count()
    sides = scored.where("stars is not null").join(notes.select("note_id", "text"), "note_id").groupBy("text")
    assert sides.agg(F.countDistinct("split").alias("n")).where("n > 1").isEmpty()


def test_recommendations_are_new_and_ranked(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    recs = models.als_business_recommendations(spark, d, k=5).cache()
    assert recs.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 5
    seen = spark.read.parquet(os.path.join(d, "reviews.parquet")).select("user_id", "business_id")
    assert recs.join(seen, ["user_id", "business_id"]).count() == 0


def test_heavy_users_still_get_k_new_businesses(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    recs = models.als_business_recommendations(spark, d, k=5).cache()
    inter = load_nv_interactions(spark, d, ["stars"]).where(F.col("stars").isNotNull())
    n_items = inter.select("business_id").distinct().count()
    per_user = inter.groupBy("user_id").agg(F.countDistinct("business_id").alias("n_seen"))
    short = (per_user.where(F.col("n_seen") > 50)
             .join(recs.groupBy("user_id").count(), "user_id", "left")
             .where(F.coalesce(F.col("count"), F.lit(0)) < F.least(F.lit(5), n_items - F.col("n_seen"))))
    assert short.count() == 0


def test_recommendations_keep_only_the_best_while_scoring(spark, data_root):
    # A cross join would give every user a list of candidates from every block of businesses.
    recs = models.als_business_recommendations(spark, os.path.join(data_root, "sf0.001"))
    plan = recs._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "Join Inner\n" not in plan


def test_ratings_take_the_current_version_of_a_review(spark):
    reviews = spark.createDataFrame(
        [("r1", 1, "u", "b", 1), ("r1", 2, "u", "b", 5), ("r1", 2, "u", "b", 5), ("r2", 1, "u", "b", 4),
         ("r3", 1, "u", "c", 3), ("r3", 2, "u", "c", None)],
        "review_id string, ingested_at int, user_id string, business_id string, stars int")
    businesses = spark.createDataFrame([("b", "NV"), ("b", "NV"), ("c", "NV")], "business_id string, state string")
    assert [tuple(r) for r in models.current_ratings(reviews, businesses).collect()] == [("u", "b", 4.5)]
