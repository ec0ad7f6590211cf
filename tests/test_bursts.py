"""Bursts against every possible choice of periods."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cobasket.operators.bursts import best_periods, bursts
from cobasket.plans.behavior import review_bursts


def _all_choices(days, counts, span):
    """Separate periods with the highest total score, then the fewest days, among all choices."""
    rate, best = sum(counts) / span, (0.0, 0, [])
    for k in range(1, len(days) + 1):
        for ends in combinations(range(2 * len(days)), 2 * k):
            # Even places open a period at a day, odd ones close it there.
            if any(e % 2 != i % 2 for i, e in enumerate(ends)):
                continue
            chosen = [(a // 2, b // 2) for a, b in zip(ends[::2], ends[1::2])]
            periods = [(days[a], days[b], sum(counts[a:b + 1])) for a, b in chosen]
            covered = sum(b - a + 1 for a, b, _ in periods)
            score = sum(n for *_, n in periods) * math.log(3) - 2 * rate * covered - 5 * k
            if (round(score, 9), -covered) > (round(best[0], 9), -best[1]):
                best = score, covered, periods
    return best[2]


@pytest.mark.parametrize("seed", range(40))
def test_best_of_all_choices(seed):
    rng = random.Random(seed)
    days = sorted(rng.sample(range(60), 7))
    counts = [rng.choice([1, 1, 2, 6, 9]) for _ in days]
    assert best_periods(days, counts, 60) == _all_choices(days, counts, 60)


def test_equal_scores_cover_fewer_days():
    # 20 reviews in 80 days: ten empty days between two periods cost what a new period does.
    assert best_periods([0, 11, 70], [9, 9, 2], 80) == _all_choices([0, 11, 70], [9, 9, 2], 80)
    assert best_periods([0, 11, 70], [9, 9, 2], 80) == [(0, 0, 9), (11, 11, 9)]


def test_bursts_of_a_table(spark, data_root):
    rows = [("calm", f"2020-01-{d:02d}", 1) for d in range(1, 31)] + [
        ("sudden", "2020-01-01", 1), ("sudden", "2020-01-10", 20), ("sudden", "2020-01-12", 20), ("rare", "2020-01-03", 2)]
    daily = spark.createDataFrame(rows, "shop string, day string, events long").withColumn("day", F.col("day").cast("date"))
    found = bursts(daily, "shop", 300).where("shop != 'calm'").collect()
    assert [(r.shop, str(r.first_day), str(r.last_day), r.events) for r in found] == [
        ("sudden", "2020-01-10", "2020-01-12", 40)]
    assert found[0].expected == pytest.approx(41 / 300 * 3)
    assert found[0].score == pytest.approx(40 * math.log(3) - 2 * 41 / 300 * 3 - 5)
    assert bursts(daily.limit(0), "shop", 1).count() == 0
    for folder in ("sf0.001", "odd"):
        assert review_bursts(spark, f"{data_root}/{folder}").where("score <= 0 OR first_day > last_day").isEmpty()
