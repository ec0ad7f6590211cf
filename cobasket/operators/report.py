"""Views of a mined result: levels, order, sizes and the text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobasket.functions.itemsets import format_itemset, format_level
from cobasket.operators.ranking import with_position


def group_by_size(itemsets: DataFrame) -> DataFrame:
    """One row per size: ``itemsets`` sorted element by element, and ``n_itemsets``.

    A level is one row by definition, so a level's sets are gathered into
    one array; the itemset table itself is the output that scales.
    """
    return (itemsets.groupBy(F.col("size").cast("int").alias("size"))
            .agg(F.array_sort(F.collect_list("items")).alias("itemsets"))
            .select("size", F.size("itemsets").cast("long").alias("n_itemsets"), "itemsets"))


def max_itemset_size(itemsets: DataFrame) -> DataFrame:
    """Exactly one row: the largest set size, or 0 when there are no sets."""
    return itemsets.agg(F.coalesce(F.max("size"), F.lit(0)).cast("int").alias("max_size"))


def order_itemsets(itemsets: DataFrame) -> DataFrame:
    """Every set with its 1-based position by size, then element by element, and its label."""
    ranked = with_position(itemsets.select("items", "size", "support"), ["size", "items"])
    return ranked.select("position", "items", "size", "support",
                         format_itemset("items").alias("label"))


def top_itemsets(itemsets: DataFrame, n: int = 100, min_size: int = 2) -> DataFrame:
    """The ``n`` most supported sets of at least ``min_size`` items.

    Order: support descending, size descending, then items ascending.  Spark
    plans ``orderBy().limit()`` as a per-partition top-n and a final merge.
    """
    top = (itemsets.where(F.col("size") >= min_size)
           .orderBy(F.desc("support"), F.desc("size"), F.asc("items")).limit(n))
    w = Window.orderBy(F.desc("support"), F.desc("size"), F.asc("items"))
    # At most n rows reach this window.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "items",
                      F.col("size").cast("int"), F.col("support").cast("long"))


def _section(levels: DataFrame, first_line: int) -> DataFrame:
    w = Window.orderBy("size")
    # One row per level (bounded by the largest set size).
    return (levels.withColumn("_r", F.row_number().over(w))
            .select(F.explode(F.array(
                F.struct((F.lit(first_line) + 2 * F.col("_r") - 1).alias("line_no"),
                         format_level("itemsets").alias("line")),
                F.struct((F.lit(first_line) + 2 * F.col("_r")).alias("line_no"),
                         F.lit("").alias("line")))).alias("l"))
            .select("l.line_no", "l.line"))


def report_lines(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """The two-section text report as ``(line_no, line)`` rows.

    ``Candidates:``, then every candidate level by ascending size, each
    followed by an empty line; then ``Frequent Itemsets:`` and the frequent
    levels the same way.  With nothing mined only the headings remain.
    """
    spark = candidates.sparkSession
    cand_levels = group_by_size(candidates).select("size", "itemsets")
    n_cand = candidates.select("size").distinct().count()
    freq_levels = group_by_size(frequent).select("size", "itemsets")
    head = spark.createDataFrame(
        [(1, "Candidates:"), (2 + 2 * n_cand, "Frequent Itemsets:")], "line_no int, line string")
    out = (head.unionByName(_section(cand_levels, 1))
           .unionByName(_section(freq_levels, 2 + 2 * n_cand)))
    return out.select(F.col("line_no").cast("int"), "line")


def write_report(lines: DataFrame, path: str) -> str:
    """Write the lines, in order, as one text file inside folder ``path`` (replaced)."""
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").text(path))
    return path
