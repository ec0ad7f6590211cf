"""The extracted pairs as raw text: one ``user,business`` line per row.

Lines are split at commas with no CSV quoting or trimming: quotes are
ordinary characters, ``u,`` gives an empty business, and fields after the
second are ignored.  Every line equal to the header is dropped, wherever it
occurs (a file set repeats the header once per file).  A line without a
comma fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.itemsets import split_fields
from cobasket.sources.tables import read_table


def header_of(lines: DataFrame, order_col: str = "line_id") -> str | None:
    """Text of the line with the smallest ``order_col`` (a distributed top-1)."""
    first = lines.orderBy(order_col).select("line").limit(1).collect()
    return first[0]["line"] if first else None


def drop_header_rows(lines: DataFrame, header: str | None) -> DataFrame:
    """Drop every line equal to ``header``."""
    if header is None:
        return lines
    return lines.where(F.col("line") != F.lit(header))


def split_pair(line: Column) -> tuple[Column, Column]:
    """(user, business) of one line; raises on a line with no comma."""
    parts = split_fields(line)
    user = F.when(F.instr(line, ",") == 0,
                  F.raise_error(F.concat(F.lit("pair line without a comma: "), line))
                  ).otherwise(parts.getItem(0))
    return user, F.element_at(parts, 2)


def parse_pair_lines(lines: DataFrame, header: str | None = None,
                     order_col: str = "line_id") -> DataFrame:
    """(line_id, user_id, business_id) from a table of lines; headers dropped."""
    if header is None:
        header = header_of(lines, order_col)
    body = drop_header_rows(lines, header)
    user, business = split_pair(F.col("line"))
    return body.select(order_col, user.alias("user_id"), business.alias("business_id"))


def read_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pair_lines`` table read the way the mining jobs read it."""
    lines = read_table(spark, data_dir, "pair_lines", ["line_id", "line"])
    return parse_pair_lines(lines)


def read_pair_text(spark: SparkSession, path: str, header: str | None = None,
                   recursive: bool = False) -> DataFrame:
    """(user_id, business_id) from CSV text files at ``path`` (a file or folder).

    Without ``header`` the first line of the first file is taken; give it
    explicitly when the file order is not known.  ``recursive`` also reads
    the files of nested folders (one per stream batch, for example).
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    text = reader.text(path).withColumnRenamed("value", "line")
    if header is None:
        first = text.limit(1).collect()
        header = first[0]["line"] if first else None
    user, business = split_pair(F.col("line"))
    return drop_header_rows(text, header).select(user.alias("user_id"),
                                                 business.alias("business_id"))
