"""Mining operators on the small worked example and on generated baskets."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cobasket.operators import candidates as cand_ops
from cobasket.operators.common_items import common_item_levels
from cobasket.operators.mining import  level_wise
from cobasket.operators.report import report_lines
from cobasket.operators.son import son_candidates, son_frequent_itemsets
from cobasket.operators.support import containment_join, itemset_support

# Eight users and their businesses; identifiers chosen so that string order
# and numeric order differ.  The pair (3, 10) appears twice.
EXAMPLE = {"1": ["10", "2", "9"], "2": ["10", "2", "9"], "3": ["10", "2", "10"],
           "4": ["10", "2", "7", "9"], "5": ["7"], "6": ["2", "7"], "8": ["10", "9"],
           "10": ["5", "7"]}


def example_pairs(spark, swap=False):
    rows = [(u, b) for u, bs in EXAMPLE.items() for b in bs]
    if swap:
        rows = [(b, u) for u, b in rows]
    return spark.createDataFrame(rows, "basket_id string, item string")


def mined(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def test_case_one(spark):
    got = mined(level_wise(example_pairs(spark), 3))
    assert got == {("10",): 5, ("2",): 5, ("7",): 4, ("9",): 4, ("10", "2"): 4,
                   ("10", "9"): 4, ("2", "9"): 3, ("10", "2", "9"): 3}


def test_case_two(spark):
    got = mined(level_wise(example_pairs(spark, swap=True), 3))
    assert got == {("1",): 3, ("2",): 3, ("4",): 4, ("1", "2"): 3, ("1", "4"): 3,
                   ("2", "4"): 3, ("1", "2", "4"): 3}


def test_basket_size_filter(spark):
    from cobasket.operators.baskets import filter_basket_size
    got = mined(level_wise(filter_basket_size(example_pairs(spark), 2), 3))
    assert got == {("10",): 3, ("2",): 3, ("9",): 3, ("10", "2"): 3, ("10", "9"): 3,
                   ("2", "9"): 3, ("10", "2", "9"): 3}
    assert mined(level_wise(filter_basket_size(example_pairs(spark), 4), 3)) == {}
    assert mined(level_wise(example_pairs(spark), 9)) == {}


@pytest.mark.parametrize("policy,expected", [
    ("equal", {("10",), ("2",), ("7",), ("9",), ("10", "9")}),
    ("proportional", {("10",), ("2",), ("10", "2")}),
    ("floor", {("10",), ("2",), ("7",), ("9",), ("10", "2"), ("10", "9"), ("2", "7"),
               ("2", "9"), ("10", "2", "9")}),
])
def test_son_candidates_by_policy(spark, policy, expected):
    chunk = F.pmod(F.col("basket_id").cast("int"), F.lit(2))
    got = son_candidates(example_pairs(spark), 5, chunk=chunk, n=2, policy=policy)
    assert {tuple(r["items"]) for r in got.collect()} == expected
    frequent = son_frequent_itemsets(example_pairs(spark), 5, chunk=chunk, policy=policy)
    assert mined(frequent) == {("10",): 5, ("2",): 5}


def test_golden_report(spark):
    chunk = F.pmod(F.col("basket_id").cast("int"), F.lit(2))
    pairs = example_pairs(spark)
    cands = son_candidates(pairs, 3, chunk=chunk, n=2, policy="equal")
    lines = report_lines(cands, level_wise(pairs, 3)).orderBy("line_no").collect()
    text = "".join(r["line"] + "\n" for r in lines)
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    assert text == ("Candidates:\n"
                    "('10'),('2'),('7'),('9')\n\n"
                    "('10', '2'),('10', '9'),('2', '7'),('2', '9')\n\n"
                    "('10', '2', '9')\n\n"
                    "Frequent Itemsets:\n"
                    "('10'),('2'),('7'),('9')\n\n"
                    "('10', '2'),('10', '9'),('2', '9')\n\n"
                    "('10', '2', '9')\n\n")


def test_empty_report_has_headings_only(spark):
    empty = spark.createDataFrame([], "items array<string>, size int, support bigint")
    lines = report_lines(empty, empty).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [(1, "Candidates:"), (2, "Frequent Itemsets:")]


def test_candidate_joins(spark):
    level = spark.createDataFrame([(["a", "b"],), (["a", "c"],), (["b", "d"],)], "items array<string>")
    sets = lambda df: {tuple(r["items"]) for r in df.collect()}
    assert sets(cand_ops.prefix_candidates(level)) == {("a", "b", "c")}
    assert sets(cand_ops.overlap_candidates(level)) == {("a", "b", "c"), ("a", "b", "d")}
    assert sets(cand_ops.subset_candidates(level, 3)) == {
        ("a", "b", "c"), ("a", "b", "d"), ("a", "c", "d"), ("b", "c", "d")}
    items = spark.createDataFrame([("x",), ("y",), ("z",)], "item string")
    assert {(r[0], r[1]) for r in cand_ops.pair_candidates(items).collect()} == {
        ("x", "y"), ("x", "z"), ("y", "z")}


def brute_force(baskets, s, max_size=None):
    counts = {}
    for items in baskets.values():
        items = sorted(set(items))
        for k in range(1, min(len(items), max_size or len(items)) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {c: n for c, n in counts.items() if n >= s}


baskets_strategy = st.dictionaries(
    st.text(alphabet="abcXY01é", min_size=1, max_size=3),
    st.lists(st.sampled_from(["a", "b", "c", "d", "e", "B", "10", "9", ""]), min_size=1, max_size=6),
    min_size=1, max_size=12)


def test_common_items_are_counted_without_a_row_per_occurrence(spark):
    rng = random.Random(4)
    baskets = {f"u{n:03d}": [i for i in "abcdefgh" if rng.random() < 0.6] + [f"rare{n}"] for n in range(150)}
    pairs = spark.createDataFrame([(u, i) for u, items in baskets.items() for i in items], "basket_id string, item string")
    expected = brute_force(baskets, 15)
    levels = common_item_levels(pairs, spark.createDataFrame([(i,) for i in "abcdefgh"], "item string"), 15)
    assert {tuple(r["items"]): r["support"] for found in levels for r in found.collect()} == {
        items: n for items, n in expected.items() if len(items) > 1}
    assert mined(level_wise(pairs, lambda n: n // 10)) == expected
    assert mined(level_wise(pairs, lambda n: n // 10, max_size=2)) == {c: n for c, n in expected.items() if len(c) < 3}
    without_ab = lambda sets: sets.where("NOT (array_contains(items, 'a') AND array_contains(items, 'b'))")
    assert mined(level_wise(pairs, lambda n: n // 10, admit=without_ab)) == {
        c: n for c, n in expected.items() if not {"a", "b"} <= set(c)}


@settings(max_examples=3, deadline=None)
@given(baskets=baskets_strategy)
def test_support_counting_matches_brute_force(spark, baskets):
    rows = [(k, v) for k, vs in baskets.items() for v in vs]
    pairs = spark.createDataFrame(rows, "basket_id string, item string")
    every = brute_force(baskets, 1)
    wanted = list(every)[:20] + [("zz",), ("a", "zz")]
    wanted_df = spark.createDataFrame([(list(w),) for w in wanted], "items array<string>")
    got = mined(itemset_support(pairs, wanted_df, split_width=2))
    assert got == {w: every[w] for w in wanted if w in every}


def test_hot_basket_is_salted_and_counted_in_full(spark):
    random.seed(3)
    rows = [("hot", f"i{j:02d}") for j in range(40)]
    rows += [(f"u{u}", f"i{random.randrange(40):02d}") for u in range(60) for _ in range(3)]
    pairs = spark.createDataFrame(rows, "basket_id string, item string")
    baskets = {}
    for b, i in rows:
        baskets.setdefault(b, []).append(i)
    expected = brute_force(baskets, 3, max_size=3)
    assert mined(level_wise(pairs, 3, split_width=8, max_size=3)) == expected
    matches = containment_join(pairs, spark.createDataFrame([(["i00", "i01"],)], "items array<string>"),
                               split_width=8)
    assert matches.where(F.col("basket_id") == "hot").count() == 1


def test_grouped_thresholds(spark):
    pairs = example_pairs(spark).withColumn("g", F.pmod(F.col("basket_id").cast("int"), F.lit(2)))
    thresholds = spark.createDataFrame([(0, 2), (1, 3)], "g int, min_support int")
    got = level_wise(pairs.select("g", "basket_id", "item"), thresholds, by=["g"]).collect()
    for g, s in [(0, 2), (1, 3)]:
        part = {u: v for u, v in EXAMPLE.items() if int(u) % 2 == g}
        assert {tuple(r["items"]): r["support"] for r in got if r["g"] == g} == brute_force(part, s)


def test_incremental_update_equals_mining_everything(spark, data_root):
    import os

    from cobasket.functions.thresholds import relative_support_value
    from cobasket.operators.incremental import update_frequent_sets

    d = os.path.join(data_root, "sf0.001")
    reviews = spark.read.parquet(os.path.join(d, "reviews.parquet"))
    nv = spark.read.parquet(os.path.join(d, "businesses.parquet")).where(F.col("state") == "NV")
    rows = (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .join(nv.select("business_id"), "business_id", "left_semi"))
    cut = rows.agg(F.expr("percentile_approx(ingested_at, 0.6)")).first()[0]
    to_pairs = lambda df: df.select(F.col("user_id").alias("basket_id"),
                                    F.col("business_id").alias("item")).distinct()
    old = to_pairs(rows.where(F.col("ingested_at") <= cut))
    added = to_pairs(rows).join(old, ["basket_id", "item"], "left_anti")
    threshold = lambda n: relative_support_value(n, 200, 2)
    old_result = level_wise(old, threshold)
    updated = update_frequent_sets(old, added, old_result, threshold)
    assert mined(updated) == mined(level_wise(to_pairs(rows), threshold))


def test_mining_leaves_nothing_cached(spark):
    pairs = spark.createDataFrame([(f"b{i % 7}", f"i{i % 5}") for i in range(35)], "basket_id string, item string")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert level_wise(pairs, 3).count() == 31
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_support_in_a_very_wide_basket(spark):
    """A basket of 20,000 items holds 200 million pairs; only the wanted ones may cost anything."""
    pairs = spark.range(20000).selectExpr("'wide' AS basket_id", "format_string('i%05d', id) AS item").unionByName(
        spark.createDataFrame([("b", "i00000"), ("b", "i00001"), ("b", "i19999")], "basket_id string, item string"))
    wanted = spark.range(19998).selectExpr("array(format_string('i%05d', id), format_string('i%05d', id + 1)) AS items")
    support = {tuple(r["items"]): r.support for r in itemset_support(pairs, wanted).collect()}
    assert len(support) == 19998
    assert support.pop(("i00000", "i00001")) == 2 and set(support.values()) == {1}
