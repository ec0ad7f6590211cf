"""Exact mining of frequent sequences: which items follow which in many baskets.

Sequences grow by one item per level.  For each basket and sequence only the
earliest possible end is kept: whatever can follow a later end can follow that
one too.  A level is one join of these ends with the basket's later events.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.mining import reliable_checkpoint


def frequent_sequences(events: DataFrame, min_support: int) -> DataFrame:
    """Every sequence that at least ``min_support`` baskets follow.

    ``events``: basket_id, item, at.  A basket follows (i1, ..., ik) if it has
    these items at strictly increasing times; other events may lie between.
    Returns sequence, length, support.  Empty events give an empty result.
    """
    ends = events.groupBy("basket_id", "item").agg(F.min("at").alias("end"))
    single = reliable_checkpoint(ends.groupBy("item").agg(F.count("*").alias("support"))
                                 .where(F.col("support") >= min_support))
    events = reliable_checkpoint(events.join(single, "item", "left_semi")
                                 .select("basket_id", "item", "at").distinct())
    level = single.select(F.array("item").alias("sequence"), "support")
    reached = (ends.join(single, "item", "left_semi")
               .select("basket_id", F.array("item").alias("sequence"), "end"))
    levels = []
    while not level.isEmpty():
        levels.append(level)
        longer = (reached.join(events, "basket_id").where(F.col("at") > F.col("end"))
                  .groupBy("basket_id", "sequence", "item").agg(F.min("at").alias("end"))
                  .select("basket_id", F.concat("sequence", F.array("item")).alias("sequence"), "end")
                  .persist(StorageLevel.MEMORY_AND_DISK))
        level = reliable_checkpoint(longer.groupBy("sequence").agg(F.count("*").alias("support"))
                                    .where(F.col("support") >= min_support))
        reached = reliable_checkpoint(longer.join(level, "sequence", "left_semi"))
        longer.unpersist()
    found = level
    for counted in levels:
        found = found.unionByName(counted)
    return found.select("sequence", F.size("sequence").alias("length"), "support")
