"""Data-quality jobs on the business directory and the reviews table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.sources.tables import read_table


def cleaned_state(c):
    """State text with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def state_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw state value (null as one group) and which NV filters would take it."""
    b = read_table(spark, data_dir, "businesses", ["business_id", "state"])
    return (b.groupBy("state").agg(F.count("*").alias("rows"),
                                   F.countDistinct("business_id").alias("businesses"))
            .select("state", "rows", "businesses",
                    F.coalesce(F.col("state") == "NV", F.lit(False)).alias("exact_nv"),
                    F.coalesce(cleaned_state(F.col("state")) == "NV", F.lit(False))
                    .alias("cleaned_nv")))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses named by reviews but absent from the directory, with rows and users."""
    reviews = (read_table(spark, data_dir, "reviews", ["business_id", "user_id"])
               .where(F.col("business_id").isNotNull()))
    known = read_table(spark, data_dir, "businesses", ["business_id"])
    orphans = reviews.join(known, "business_id", "left_anti")
    return orphans.groupBy("business_id").agg(
        F.count("*").alias("rows"), F.countDistinct("user_id").alias("users"))
