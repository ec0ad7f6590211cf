"""Dense global positions without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  Instead the rows are range-partitioned and sorted, each row takes its
position inside its partition, and a table with one row per partition (a
size bounded by the partition count) supplies each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.operators.mining import reliable_checkpoint


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``BIGINT`` position in the given (tie-free) order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = reliable_checkpoint(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("_pid", F.shiftright("_mid", 33))
    offsets = (ranked.groupBy("_pid").agg(F.count("*").alias("_n"))
               .withColumn("_off", F.sum("_n").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_pid", F.coalesce("_off", F.lit(0)).alias("_off")))
    return (ranked.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid")
                               - F.shiftleft(F.col("_pid"), 33) + 1).cast("long"))
            .drop("_mid", "_pid", "_off"))
