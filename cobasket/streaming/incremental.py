"""Frequent Nevada business sets kept current over the review stream.

Each micro-batch (a landed file of reviews) adds its new distinct Nevada
(user, business) pairs to the baskets table as a folder of its own, updates
the frequent sets from the previous result (see
:mod:`cobasket.operators.incremental`) and publishes them as a new version
of the result table.  Both writes are named by batch id, so a batch replayed
after a restart rewrites exactly what it wrote before, and readers only see
committed versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import relative_support_value
from cobasket.operators.incremental import update_frequent_sets
from cobasket.operators.mining import counted_schema
from cobasket.session import fresh_output_dir
from cobasket.sources.sinks import committed, table_versions, write_next_version
from cobasket.sources.tables import read_table
from cobasket.streaming.jobs import FILES_PER_BATCH, run_batches, stream_table


def _pairs_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    schema = "basket_id string, item string"
    done = [f"{root}/batch={b:010d}" for b in range(batch_id)
            if committed(spark, f"{root}/batch={b:010d}")]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)


def _result_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    versions = [v for v in table_versions(spark, table) if v <= batch_id]
    if not versions:
        return None
    return spark.read.parquet(f"{table}/v={versions[-1]:08d}")


def incremental_business_sets(spark: SparkSession, data_dir: str,
                              state_dir: str | None = None,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Frequent sets (s = max(5, ceil(N / 200))) over all reviews received so far."""
    state = state_dir or fresh_output_dir(spark, "incremental_business_sets")
    pairs_root, result_table = f"{state}/baskets", f"{state}/result"
    nv = (read_table(spark, data_dir, "businesses", ["business_id", "state"])
          .where(F.col("state") == "NV").select("business_id").distinct())

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
               .join(nv, "business_id", "left_semi")
               .select(F.col("user_id").alias("basket_id"), F.col("business_id").alias("item"))
               .distinct())
        old = _pairs_before(spark, pairs_root, batch_id)
        added = new.join(old, ["basket_id", "item"], "left_anti")
        added.write.mode("overwrite").parquet(f"{pairs_root}/batch={batch_id:010d}")
        added = spark.read.parquet(f"{pairs_root}/batch={batch_id:010d}")
        previous = _result_before(spark, result_table, batch_id)
        result = update_frequent_sets(old, added, previous,
                                      lambda n: relative_support_value(n, 200, 5))
        write_next_version(result.select("items", "size", "support"), result_table, batch_id + 1)

    reviews = stream_table(spark, data_dir, "reviews", files_per_batch).select("user_id", "business_id")
    run_batches(reviews, handle, f"{state}/_checkpoint")
    versions = table_versions(spark, result_table)
    if not versions:
        return spark.createDataFrame([], counted_schema())
    return spark.read.parquet(f"{result_table}/v={versions[-1]:08d}")
