"""The best unseen items per user equal a plain comparison of all scores."""

import numpy as np
import pytest

from cobasket.operators.products import best_unseen


@pytest.mark.parametrize("k", [3, 140])
def test_best_unseen_items_equal_all_scores_sorted(spark, k):
    rng = np.random.default_rng(5)
    # Small whole numbers make many equal scores; the users' ids have gaps.
    users = {int(u) * 3: rng.integers(-2, 3, 4).astype(float).tolist() for u in range(300)}
    items = {b: rng.integers(-2, 3, 4).astype(float).tolist() for b in range(350)}
    seen = {(u, int(b)) for u in users for b in rng.choice(350, 5, replace=False)}
    seen |= {(0, b) for b in range(349)} | {(3, b) for b in range(350)}
    factors = "id int, features array<float>"
    got = best_unseen(spark.createDataFrame([*users.items()], factors), spark.createDataFrame([*items.items()], factors),
                      spark.createDataFrame([*seen], "u int, b int"), k, group_users=20, block_items=150)
    expected = set()
    for u, x in users.items():
        scores = sorted((-float(np.dot(x, y)), b) for b, y in items.items() if (u, b) not in seen)
        expected |= {(u, b, rank, -s) for rank, (s, b) in enumerate(scores[:k], 1)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
