"""Model jobs on the reviews: factor-model recommendations and a star classifier.

Both are Spark ML pipelines trained on the tables themselves.  Identifiers
are mapped to dense integer ids with a distributed ranking (no driver-side
label dictionary), and train/test splits come from a hash of the key so a
rerun gives the same split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.products import best_unseen
from cobasket.operators.ranking import with_position
from cobasket.plans.common import state_interactions
from cobasket.plans.feed_jobs import REVIEW_COLUMNS, latest_versions
from cobasket.sources.tables import read_table


def dense_ids(values: DataFrame, col: str, id_col: str) -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1 in code-point order."""
    ranked = with_position(values.select(col).distinct(), [col], "_pos")
    return ranked.select(col, (F.col("_pos") - 1).cast("int").alias(id_col))


def current_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """(user_id, business_id, rating): mean stars over the current version of each Nevada review."""
    current = latest_versions(reviews, ["user_id", "business_id", "stars"]).where("stars IS NOT NULL")
    return (state_interactions(current, businesses, extra=["stars"])
            .groupBy("user_id", "business_id").agg(F.avg("stars").alias("rating")))


def als_business_recommendations(spark: SparkSession, data_dir: str, k: int = 10,
                                 rank: int = 16, seed: int = 42) -> DataFrame:
    """Top ``k`` Nevada businesses per user that the user has not reviewed, by ALS score.

    Ratings are each user's mean stars for a business, over the current
    version of every review.
    """
    from pyspark.ml.recommendation import ALS

    # the ratings are numbered by user and by business and then joined with both: read once for all three
    ratings = current_ratings(
        read_table(spark, data_dir, "reviews", ["review_id", "ingested_at", "user_id", "business_id", "stars"]),
        read_table(spark, data_dir, "businesses", ["business_id", "state"])).persist(StorageLevel.MEMORY_AND_DISK)
    users = dense_ids(ratings, "user_id", "u")
    items = dense_ids(ratings, "business_id", "b")
    train = (ratings.join(users, "user_id").join(items, "business_id").select("u", "b", "rating")
             .persist(StorageLevel.MEMORY_AND_DISK))
    model = ALS(rank=rank, maxIter=10, regParam=0.1, userCol="u", itemCol="b",
                ratingCol="rating", coldStartStrategy="drop", seed=seed).fit(train)
    ratings.unpersist()
    top = best_unseen(model.userFactors, model.itemFactors, train.select("u", "b"), k)
    return (top.join(users, "u").join(items, "b")
            .select("user_id", "business_id", "rank", F.col("score").cast("double")))


def review_stars_classifier(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                            seed: int = 42) -> DataFrame:
    """Predict each review's stars from its text (TF-IDF + multinomial logistic regression).

    Trained on the current version of every review with text and stars,
    except a held-out ``test_fraction`` chosen by a hash of the review id.
    Returns every such review with its prediction and its split.
    """
    reviews = latest_versions(read_table(spark, data_dir, "reviews", REVIEW_COLUMNS))
    labelled = (reviews.where(F.col("text").isNotNull() & F.col("stars").isNotNull())
                .select("review_id", "text", F.col("stars").cast("int").alias("stars")))
    return star_classifier(labelled, "review_id", test_fraction=test_fraction, seed=seed)


def note_star_ratings(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                      seed: int = 42) -> DataFrame:
    """Predicted stars of every note that has a text, learned from the rated ones.

    ``split`` is ``unrated`` for notes left without stars, which get a rating
    this way.  Notes sent twice have one text and so fall on one side of the
    split; the held-out accuracy isn't flattered by copies.
    """
    notes = (read_table(spark, data_dir, "rated_notes", ["note_id", "text", "stars"])
             .where(F.col("text").isNotNull()))
    return star_classifier(notes, "note_id", split_on="text", test_fraction=test_fraction, seed=seed)


def star_classifier(rows: DataFrame, key: str, *, split_on: str | None = None, test_fraction: float = 0.2,
                    seed: int = 42, reg_params: tuple[float, ...] = (0.01, 0.1, 1.0)) -> DataFrame:
    """(key, stars, predicted_stars, split) of ``rows``, which hold the key, text and stars.

    Rows whose hashed ``split_on`` (the key by default) falls in
    ``test_fraction`` are held out; rows without stars are only predicted.  The
    regularisation strength is chosen on a validation share of the training
    rows, so text that says little about the stars gives a model that falls
    back to the class priors instead of fitting noise.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
    from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

    split = (rows
             .select(key, "text", "stars",
                     (F.col("stars") - 1).cast("double").alias("label"),
                     F.when(F.col("stars").isNull(), "unrated")
                     .when(F.pmod(F.xxhash64(F.lit(seed), split_on or key), F.lit(1000))
                            < int(test_fraction * 1000), "test").otherwise("train")
                     .alias("split")))
    # words are split and hashed once, not again for every strength that is tried
    hashed = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
    ])
    split = hashed.fit(split).transform(split).drop("text", "tokens").persist(StorageLevel.MEMORY_AND_DISK)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30,
                            family="multinomial")
    pipeline = Pipeline(stages=[IDF(inputCol="tf", outputCol="features", minDocFreq=2), lr])
    tuner = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
        trainRatio=0.75, seed=seed)
    model = tuner.fit(split.where(F.col("split") == "train")).bestModel
    scored = model.transform(split)
    return scored.select(key, F.col("stars").cast("int"),
                         (F.col("prediction") + 1).cast("int").alias("predicted_stars"), "split")
