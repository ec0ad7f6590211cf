"""A restartable mining job continues after its last finished level."""

import shutil

import pytest

from cobasket.operators import mining
from cobasket.plans.pair_text_jobs import resumable_level_wise


def test_restart_reads_finished_levels(spark, out_dir, monkeypatch):
    pairs = spark.createDataFrame([(f"u{u}", f"b{b}") for u in range(8) for b in range(u % 3, 6)],
                                  "basket_id string, item string")
    want = {tuple(r.items_): r.support for r in
            mining.level_wise(pairs, 3).withColumnRenamed("items", "items_").collect()}
    resumable_level_wise(pairs, 3, f"{out_dir}/whole")
    for name in ("sets1", "kept", "sets2", "occ2"):  # what a run leaves that stops after level 2
        shutil.copytree(f"{out_dir}/whole/{name}", f"{out_dir}/stopped/{name}")

    extended = []
    extend = mining.extend_occurrences
    monkeypatch.setattr(mining, "extend_occurrences", lambda *a: extended.append(1) or extend(*a))
    monkeypatch.setattr(mining, "distinct_pairs", lambda *a: pytest.fail("level 1 was counted again"))
    got = resumable_level_wise(pairs, 3, f"{out_dir}/stopped").withColumnRenamed("items", "items_")
    assert {tuple(r.items_): r.support for r in got.collect()} == want
    assert len(extended) == max(map(len, want)) - 1  # levels 3 to the largest, and the empty one after it
