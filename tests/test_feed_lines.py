"""The feed lines, some of them deliberately broken, are made up for the tests."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cobasket.functions.thresholds import ceil_div, floor_threshold, proportional_threshold
from cobasket.operators.similarity import jaccard_pairs
from cobasket.plans import file_jobs
from cobasket.sources.sinks import read_latest, write_next_version
from cobasket.streaming.jobs import run_batches, stream_table

GOOD = ['{"review_id": "a"}', ' {"review_id": "a", "cool": {"x": [1, 2]}} ', "{}", '{"review_id": "]}"}']
BAD = ['{"review_id": "a"}]', '{"review_id": "a"}] junk', '{"review_id": "a"}}', '{"review_id": "a"} junk',
       '{"review_id": "a"}, {"review_id": "b"}', '{"review_id": "a"', "", "null", '{"review_id": "a"},']


def test_file_job_fails_on_a_broken_line(spark, out_dir):
    for name, lines in (("businesses", ['{"business_id": "b", "state": "NV"}']),
                        ("reviews", ['{"user_id": "u", "business_id": "b"}}'])):
        with open(os.path.join(out_dir, name), "w") as f:
            f.write("\n".join(lines))
    with pytest.raises(PySparkException, match="malformed line"):
        file_jobs.extract(spark, f"{out_dir}/reviews", f"{out_dir}/businesses", f"{out_dir}/pairs")


def test_thresholds_are_exact_past_double_precision(spark):
    big = (1 << 53) + 1
    row = spark.range(1).select(ceil_div(F.lit(big), 1), floor_threshold(F.lit(big), 1),
                                proportional_threshold(F.lit(3), F.lit(big), F.lit(3))).first()
    assert tuple(row) == (big, big, big)


def test_streams_read_single_files_and_folders_of_parts(spark, out_dir):
    rows = spark.range(90).withColumn("x", F.col("id") * 2)
    rows.repartition(3).write.parquet(f"{out_dir}/parts/t.parquet")
    rows.coalesce(1).write.parquet(f"{out_dir}/made")
    os.makedirs(f"{out_dir}/single")
    part = next(f for f in os.listdir(f"{out_dir}/made") if f.endswith(".parquet"))
    os.link(f"{out_dir}/made/{part}", f"{out_dir}/single/t.parquet")
    for kind in ("parts", "single"):
        seen = []
        run_batches(stream_table(spark, f"{out_dir}/{kind}", "t"),
                    lambda batch, _: seen.extend(r.id for r in batch.collect()), f"{out_dir}/ckpt-{kind}")
        assert sorted(seen) == list(range(90))


def test_a_replayed_batch_sees_the_version_before_it(spark, out_dir):
    for version in (1, 2):
        write_next_version(spark.range(version), f"{out_dir}/table", version)
    assert read_latest(spark, f"{out_dir}/table").count() == 2
    assert read_latest(spark, f"{out_dir}/table", before=2).count() == 1
    assert read_latest(spark, f"{out_dir}/table", before=1) is None


def test_jaccard_with_a_minimum_size(spark):
    sets = {"a": range(20), "b": range(13, 33), "c": range(14, 34), "d": range(5)}
    pairs = spark.createDataFrame([(str(u), i) for i, users in sets.items() for u in users], "basket_id string, item string")
    found = {(r.item_a, r.item_b): r.shared for r in jaccard_pairs(pairs, 0.2, min_size=20).collect()}
    assert found == {("a", "b"): 7, ("b", "c"): 19}
