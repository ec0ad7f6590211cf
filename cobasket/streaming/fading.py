"""Business sets that are popular now, followed on the review stream.

What counts of a review is how long ago it was written, so the state is the
latest review of each user and business.  A micro-batch adds its own latest
reviews as a folder named by its id, which a replay overwrites, and publishes
the sets as the next version of the result table.  Nothing has to be written
again as time goes by: freshness is computed from the dates when sets are weighed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.mining import reliable_checkpoint
from cobasket.operators.weighted_sets import weighted_sets
from cobasket.plans.common import state_interactions
from cobasket.session import fresh_output_dir
from cobasket.sources.sinks import read_latest, write_next_version
from cobasket.sources.tables import read_table
from cobasket.streaming.jobs import FILES_PER_BATCH, _batch_dir, _read_batches, run_batches, stream_table

HALF_LIFE_DAYS = 365
LATEST = "basket_id string, item string, reviewed timestamp"


def fading_sets(latest: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """(items, size, weight) of the sets that weigh at least max(5, W / 200).

    ``latest`` has (basket_id, item, reviewed), one row or more for each pair,
    of which the latest counts.  A user who reviewed all of a set adds the
    freshness of the oldest of these reviews, which is 1 at the latest review
    of all and halves every ``half_life_days``.  W adds up each user's highest freshness.
    """
    latest = reliable_checkpoint(latest.groupBy("basket_id", "item").agg(F.max(F.unix_micros("reviewed")).alias("at")))
    now = latest.agg(F.max("at")).first()[0]
    if now is None:
        return latest.sparkSession.createDataFrame([], "items array<string>, size int, weight double")
    days = (F.lit(now) - F.col("at")) / 86_400_000_000
    values = latest.select("basket_id", "item", F.pow(F.lit(2.0), -days / half_life_days).alias("value"))
    total = values.groupBy("basket_id").agg(F.max("value").alias("value")).agg(F.sum("value")).first()[0]
    return weighted_sets(values, max(5.0, total / 200), "least").select("items", "size", "weight")


def stream_fading_business_sets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Nevada business sets weighted by the freshness of their reviews, over all reviews received so far."""
    out = out_dir or fresh_output_dir(spark, "stream_fading_business_sets")
    businesses = read_table(spark, data_dir, "businesses", ["business_id", "state"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        (state_interactions(batch, businesses, extra=["review_date"])
         .groupBy(F.col("user_id").alias("basket_id"), F.col("business_id").alias("item"))
         .agg(F.max("review_date").alias("reviewed"))
         .write.mode("overwrite").parquet(_batch_dir(f"{out}/latest", batch_id)))
        received = _read_batches(spark, f"{out}/latest", LATEST).where(F.col("batch") <= batch_id)
        write_next_version(fading_sets(received), f"{out}/result", batch_id + 1)

    run_batches(stream_table(spark, data_dir, "reviews", files_per_batch), handle, f"{out}/_checkpoint")
    result = read_latest(spark, f"{out}/result")
    return fading_sets(spark.createDataFrame([], LATEST)) if result is None else result
