"""Physical plans: the mining path stays in the JVM, scans read only needed columns."""

import os

from pyspark.sql import functions as F

from cobasket.operators.baskets import basket_sizes, build_baskets
from cobasket.operators.mining import Occurrences, extend_occurrences
from cobasket.plans import pair_text_jobs
from cobasket.plans.reviews import nv_pairs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mining_step_has_no_python_and_no_cartesian(spark, data_root):
    pairs = nv_pairs(spark, os.path.join(data_root, "sf0.001"))
    init = Occurrences(pairs, [], 4)
    cand = extend_occurrences(init.occ, init.wide_items, [])
    counted = cand.groupBy("items").agg(F.count("*"))
    text = plan_text(counted)
    assert "Python" not in text and "ArrowEval" not in text
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_review_scan_prunes_columns_and_pushes_filters(spark, data_root):
    pairs = nv_pairs(spark, os.path.join(data_root, "sf0.001"))
    text = pairs._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:string,business_id:string>" in text
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(business_id)" in text
    assert "text" not in text.split("ReadSchema")[1].split("\n")[0]


def test_large_baskets_go_before_items_are_collected(spark, data_root, monkeypatch):
    collected = []
    monkeypatch.setattr(pair_text_jobs, "build_baskets", lambda pairs: collected.append(pairs) or build_baskets(pairs))
    pair_text_jobs.feed_basket_support(spark, os.path.join(data_root, "sf0.001"))
    sizes = basket_sizes(collected[0]).agg(F.min("n_items"), F.max("n_items")).first()
    assert tuple(sizes) == (2, 4)
