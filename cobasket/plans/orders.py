"""Basket jobs on the order tables, standing in for users and businesses.

* brand sets: an order is a basket of part brands;
* part sets by customer (case 1): a customer's basket of ECONOMY parts;
* customer sets by part (case 2): a part's basket of customers;
* part sets of active customers: case 1 over customers with more than 5 parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import relative_support_value
from cobasket.operators.baskets import (count_baskets_value, distinct_pairs,
                                        filter_basket_size, orient_pairs)
from cobasket.operators.mining import counted_schema, frequent_itemsets, level_wise
from cobasket.sources.tables import read_table


def brand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (order, brand) pairs: lineitem joined to part, brands as text, no nulls."""
    lineitem = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey"])
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_brand"])
    joined = lineitem.join(part, lineitem.l_partkey == part.p_partkey, "inner")
    return distinct_pairs(orient_pairs(joined, "l_orderkey", "p_brand"))


def frequent_brand_sets(spark: SparkSession, data_dir: str, method: str = "apriori") -> DataFrame:
    """Sets of brands ordered together in at least one in 300 orders (s = ceil(N / 300))."""
    pairs = brand_pairs(spark, data_dir)
    if method == "apriori":
        return level_wise(pairs, lambda n: relative_support_value(n, 300, 1))
    n = count_baskets_value(pairs)
    if n == 0:
        return spark.createDataFrame([], counted_schema())
    return frequent_itemsets(pairs, relative_support_value(n, 300, 1), method=method)


def economy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(o_custkey, l_partkey) of every order line of an ECONOMY part."""
    lineitem = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey"])
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey"])
    part = (read_table(spark, data_dir, "part", ["p_partkey", "p_type"])
            .where(F.col("p_type") == "ECONOMY").select("p_partkey"))
    return (lineitem.join(orders, lineitem.l_orderkey == orders.o_orderkey, "inner")
            .join(part, lineitem.l_partkey == part.p_partkey, "left_semi")
            .select("o_custkey", "l_partkey"))


def frequent_part_sets_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of ECONOMY parts bought by at least 3 customers."""
    pairs = orient_pairs(economy_lines(spark, data_dir), "o_custkey", "l_partkey")
    return level_wise(pairs, 3)


def frequent_customer_sets_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of customers who bought at least 4 common ECONOMY parts."""
    pairs = orient_pairs(economy_lines(spark, data_dir), "l_partkey", "o_custkey")
    return level_wise(pairs, 4)


def frequent_part_sets_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part sets counted over customers with more than 5 distinct ECONOMY parts, s = 3."""
    pairs = orient_pairs(economy_lines(spark, data_dir), "o_custkey", "l_partkey")
    return level_wise(filter_basket_size(pairs, 5), 3)
