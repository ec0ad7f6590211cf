"""Column functions on itemsets against Python's sets."""

from itertools import product

from cobasket.functions import (canonical_itemset, contains_itemset, itemset_overlap, itemset_prefix, itemset_size,
                                itemset_union)


def test_functions_equal_set_operations(spark):
    sets = [[], ["a"], ["b", "a"], ["c", "a", "b", "a"], ["", "é", "Z"]]
    rows = spark.createDataFrame(list(product(sets, sets)), "a array<string>, b array<string>").select(
        "a", "b", canonical_itemset("a").alias("canonical"), itemset_union("a", "b").alias("union"),
        itemset_overlap("a", "b").alias("overlap"), contains_itemset("a", "b").alias("contains"),
        itemset_prefix("a", 2).alias("prefix"), itemset_size(canonical_itemset("a")).alias("size")).collect()
    assert len(rows) == len(sets) ** 2
    for r in rows:
        a, b = set(r.a), set(r.b)
        assert (r.canonical, r.union, r.prefix) == (sorted(a), sorted(a | b), sorted(r.a)[:2])
        assert (r.overlap, r.contains, r.size) == (len(a & b), a >= b, len(a))
