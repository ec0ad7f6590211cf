"""Stored set index and weighted sets, against plain definitions on generated baskets."""

import os
import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from cobasket.operators import set_index as set_index_module
from cobasket.operators.set_index import look_up_sets, set_index
from cobasket.operators.weighted_sets import weighted_sets
from cobasket.plans import set_searches
from cobasket.session import job_dir
from cobasket.sources.sinks import table_versions
from cobasket.sources.tables import table_path
from cobasket.streaming.fading import stream_fading_business_sets


def _baskets(seed, n=300):
    rng = random.Random(seed)
    return {f"u{i}": set(rng.sample("abcdefgh", rng.randint(1, 5))) for i in range(n)}


@pytest.mark.parametrize("sets_per_key", [50_000, 3])
def test_lookup_counts_every_set(spark, sets_per_key):
    baskets = _baskets(1)
    # 40,000 more baskets, so that the bitmaps need a second bucket
    pairs = spark.createDataFrame([(u, i) for u, held in baskets.items() for i in held for _ in range(2)],
                                  "basket_id string, item string").unionByName(
        spark.range(40_000).selectExpr("concat('v', id) AS basket_id", "if(id % 3 = 0, 'a', 'b') AS item"))
    index = set_index(pairs)
    sets = [list(c) for k in (1, 2, 3) for c in combinations("abcdz", k)]
    found = look_up_sets(index, spark.createDataFrame([(s,) for s in sets * 2], "items array<string>"), sets_per_key)
    more = {"a": 13_334, "b": 26_666}
    expected = {tuple(s): (sum(held >= set(s) for held in baskets.values()) + (more.get(s[0], 0) if len(s) == 1 else 0),
                           sum(bool(held & set(s)) for held in baskets.values()) + sum(more.get(i, 0) for i in s))
                for s in sets}
    rows = found.collect()
    assert len(rows) == len(sets)
    assert {tuple(r["items"]): (r.all_of, r.any_of) for r in rows} == expected


def test_index_holds_each_pair_once_and_is_looked_up_in_parts(spark, monkeypatch):
    monkeypatch.setattr(set_index_module, "BASKETS_PER_PART", 64)
    baskets = _baskets(4)
    index = set_index(spark.createDataFrame([(u, i) for u, held in baskets.items() for i in held] * 2,
                                            "basket_id string, item string")).collect()
    assert sum(len(r.baskets) for r in index) == sum(map(len, baskets.values()))
    assert len({r.part for r in index}) == 5
    sets = [list(c) for k in (1, 2, 4) for c in combinations("abcdez", k)] + [["a", None], []]
    found = look_up_sets(spark.createDataFrame(index, "item string, part int, baskets array<int>"),
                         spark.createDataFrame([(s,) for s in sets], "items array<string>"), 7).collect()
    assert {tuple(r["items"]): (r.size, r.all_of, r.any_of) for r in found} == {
        tuple(s): (len(s), sum(bool(s) and held >= set(s) for held in baskets.values()),
                   sum(bool(held & set(s)) for held in baskets.values())) for s in sets}


@pytest.mark.parametrize("worth, combine", [("sum", sum), ("least", min)])
def test_weighted_sets_equal_all_subsets(spark, worth, combine):
    rng = random.Random(7)
    values = {u: {i: rng.choice([0.25, 1.0, 8.0, 64.0]) for i in held} for u, held in _baskets(2, 120).items()}
    weights = {}
    for held in values.values():
        for k in range(1, len(held) + 1):
            for items in combinations(sorted(held), k):
                n, weight = weights.get(items, (0, 0))
                weights[items] = n + 1, weight + combine(held[i] for i in items)
    at_least = sorted(w for _, w in weights.values())[-40]
    rows = spark.createDataFrame([(u, i, v) for u, held in values.items() for i, v in held.items()],
                                 "basket_id string, item string, value double")
    found = weighted_sets(rows, at_least, worth).collect()
    assert {tuple(r["items"]): (r.baskets, r.weight) for r in found} == {
        items: w for items, w in weights.items() if w[1] >= at_least}
    assert weighted_sets(rows.limit(0), 1.0, worth).count() == 0


def test_lookup_publishes_its_index_in_one_place(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first, second = (set_searches.store_business_index(spark, data_dir).collect() for _ in range(2))
    assert sorted(first) == sorted(second)
    table = job_dir(spark, "business_index", table_path(data_dir, "reviews"))
    assert len(table_versions(spark, table)) >= 2
