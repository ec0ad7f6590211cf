"""Approximate jobs stay within their stated bounds of the exact answers."""

import os

import duckdb
from pyspark.sql import functions as F

from cobasket.operators.mining import level_wise
from cobasket.operators.sampling import sampled_itemsets, sampling_rate
from cobasket.operators.sketches import approx_distinct
from cobasket.plans import insights
from cobasket.plans.reviews import frequent_business_pairs


def d01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_reviewers_bounds(spark, data_root):
    d = d01(data_root)
    got = {r[0]: r[1] for r in insights.approx_business_reviewers(spark, d).collect()}
    exact = dict(duckdb.sql(f"SELECT business_id, count(DISTINCT user_id) FROM '{d}/reviews.parquet' "
                            "WHERE business_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert got[b] == n if n <= 100 else abs(got[b] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, data_root):
    d = d01(data_root)
    got = {r[0]: r[1] for r in insights.heavy_hitter_businesses(spark, d).collect()}
    counts = dict(duckdb.sql(f"SELECT business_id, count(*) FROM '{d}/reviews.parquet' "
                             "WHERE business_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    for b, c in counts.items():
        if c >= 0.01 * total:
            assert b in got
        if c < 0.009 * total:
            assert b not in got
    for b, est in got.items():
        assert counts[b] - 0.001 * total <= est <= counts[b]


def test_quantiles_and_pair_sketch(spark, data_root):
    d = d01(data_root)
    sizes = sorted(r[0] for r in duckdb.sql(f"""
        SELECT count(DISTINCT business_id) FROM '{d}/reviews.parquet'
        WHERE user_id IS NOT NULL AND business_id IN
          (SELECT business_id FROM '{d}/businesses.parquet' WHERE state = 'NV') GROUP BY user_id""").fetchall())
    n = len(sizes)
    for r in insights.approx_basket_size_quantiles(spark, d).collect():
        lo = sum(1 for x in sizes if x < r["value"])
        hi = sum(1 for x in sizes if x <= r["value"])
        assert lo - 0.001 * n <= r["q"] * n <= hi + 0.001 * n
        assert r["max_size"] == sizes[-1]
    est = {(r[0], r[1]): r[2] for r in insights.approx_pair_support(spark, d).collect()}
    exact = {(r[0], r[1]): r[2] for r in frequent_business_pairs(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(est[k] >= exact[k] for k in exact)


def test_approx_sets_and_similarity(spark, data_root):
    from cobasket.operators.support import itemset_support
    from cobasket.plans.reviews import frequent_business_sets, nv_pairs

    d = d01(data_root)
    pairs = nv_pairs(spark, d)
    n = pairs.select("basket_id").distinct().count()
    s = max(5, -(-n // 200))
    got = insights.approx_business_sets(spark, d).cache()
    exact = {tuple(r["items"]): r["support"]
             for r in itemset_support(pairs, got.select("items")).collect()}
    for r in got.collect():
        true = exact[tuple(r["items"])]
        assert true >= 0.8 * s and abs(r["support"] - true) <= 0.1 * true
    returned = set(exact)
    for r in frequent_business_sets(spark, d).collect():
        if r["support"] >= 1.2 * s:
            assert tuple(r["items"]) in returned
    similar = {(r[0], r[1]): r[3] for r in insights.similar_businesses(spark, d).collect()}
    for r in insights.approx_similar_businesses(spark, d).collect():
        assert r[2] >= 0.3 and abs(similar[(r[0], r[1])] - r[2]) < 1e-9


def test_sampled_sets_keep_their_bounds_below_a_full_sample(spark):
    # Made-up baskets: item i is in every (i + 1)th basket, so supports range from all to a tenth.
    n, s = 60_000, 20_000
    pairs = (spark.range(n).select(F.col("id").cast("string").alias("basket_id"), "id",
                                   F.explode(F.sequence(F.lit(1), F.lit(10))).alias("i"))
             .where(F.col("id") % F.col("i") == 0)
             .select("basket_id", F.concat(F.lit("item"), "i").alias("item")))
    rate = sampling_rate(pairs, s)
    assert 0 < rate < 0.8
    exact = {tuple(r["items"]): r["support"] for r in level_wise(pairs, int(0.8 * s)).collect()}
    got = {tuple(r["items"]): r["support"] for r in sampled_itemsets(pairs, s).collect()}
    assert {k for k, v in exact.items() if v >= 1.2 * s} <= set(got) <= set(exact)
    assert all(abs(v - exact[k]) <= 0.1 * exact[k] for k, v in got.items())


def test_distinct_counts_of_empty_and_large_groups(spark):
    rows = (spark.range(100_000).select(F.lit("large").alias("key"), F.col("id").cast("string").alias("value"))
            .unionByName(spark.createDataFrame([("none", None), ("one", "x"), ("one", "x")], "key string, value string")))
    got = dict(approx_distinct(rows, "key", "value").collect())
    assert got["none"] == 0 and got["one"] == 1 and abs(got["large"] - 100_000) <= 3_000


def test_pair_sketch_covers_every_pair_of_a_very_wide_basket(spark):
    """20,000 items make 200 million pairs, which are counted without being listed."""
    from cobasket.operators.sketches import pair_estimates, pair_sketch

    wide = spark.range(20000).selectExpr("'wide' AS basket_id", "cast(id AS string) AS item")
    narrow = spark.range(300).selectExpr("cast(id DIV 3 AS string) AS basket_id", "cast(id % 3 AS string) AS item")
    sketch = pair_sketch(wide.unionByName(narrow), 1009, 3)
    every = 20000 * 19999 // 2 + 300
    assert {r.row: r.n for r in sketch.groupBy("row").agg({"count": "sum"}).toDF("row", "n").collect()} == dict.fromkeys(range(3), every)
    asked = spark.createDataFrame([("0", "1"), ("1", "2"), ("7", "8")], "a string, b string")
    few = {(r.a, r.b): r.estimate for r in pair_estimates(pair_sketch(narrow, 1009, 3), asked, 1009, 3).collect()}
    assert few == {("0", "1"): 100, ("1", "2"): 100, ("7", "8"): 0}


def test_a_basket_with_all_items_proposes_no_similar_pairs(spark):
    from cobasket.operators.similarity import _similar_candidates, jaccard_pairs

    own = spark.range(15000).selectExpr("format_string('b%d_%d', id DIV 10, id % 5) AS basket_id",
                                        "format_string('i%04d', id DIV 5) AS item")
    pairs = own.unionByName(own.selectExpr("'wide' AS basket_id", "item").distinct())
    sized = pairs.selectExpr("basket_id", "item", "6L AS n")
    assert _similar_candidates(sized, 0.2).count() == 1500
    found = jaccard_pairs(pairs, 0.2, min_size=6).collect()
    assert len(found) == 1500 and {(r.shared, r.jaccard) for r in found} == {(6, 1.0)}
