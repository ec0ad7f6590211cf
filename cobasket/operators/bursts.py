"""Periods in which something happens far more often than usual, from counts per day.

A period of d days with n events, m a day being usual, scores
``n * ln(times) - (times - 1) * m * d - opening``: how much better ``times``
the usual rate explains it than the usual rate does, less a price for opening
a period at all.  The best choice of separate periods comes from one pass over
the days that keeps two states, one inside a period and one outside.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_periods(days: Sequence[int], counts: Sequence[int], span: int, times: int = 3,
                 opening: int = 5) -> list[tuple[int, int, int]]:
    """(first day, last day, events) of the periods with the highest total score.

    ``days`` ascend and have at least one event each; ``span`` is the number of
    days that the usual rate is taken over.  Of several best choices the one
    with the fewest days is returned.  Prices are whole numbers of 1/span, so
    that ties are told exactly.
    """
    gain, per_day, per_period = math.log(times), (times - 1) * sum(map(int, counts)), opening * span

    def better(a: tuple, b: tuple) -> bool:
        """Compares (events, price, days)."""
        if a[0] == b[0]:
            return a[1:3] < b[1:3]
        return (a[0] - b[0]) * gain > (a[1] - b[1]) / span

    outside, inside = (0, 0, 0, None), None  # the last field links back through the periods chosen
    before = 0
    for day, n in zip(map(int, days), map(int, counts)):
        events, price, covered, chosen = outside
        entered = (events + n, price + per_period + per_day, covered + 1, (chosen, day, day, n))
        if inside:
            events, price, covered, (chosen, first, _, held) = inside
            gap = day - before
            stayed = (events + n, price + per_day * gap, covered + gap, (chosen, first, day, held + n))
            entered = stayed if better(stayed, entered) else entered
        inside, before = entered, day
        if better(inside, outside):
            outside = inside
    periods, link = [], outside[3]
    while link:
        link, *period = link
        periods.append(tuple(period))
    return periods[::-1]


def bursts(daily: DataFrame, key: str, span: int, times: int = 3, opening: int = 5) -> DataFrame:
    """(key, first_day, last_day, events, expected, score) of every burst in ``daily(key, day, events)``.

    ``daily`` has one row per key and day, so a key's row of counts is as long
    as the calendar at most, however many events it has.
    """
    @F.pandas_udf("array<array<bigint>>")
    def periods(days: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([[list(p) for p in best_periods(d, c, span, times, opening)]
                          for d, c in zip(days, counts)], dtype="object")

    gain = math.log(times)
    rows = (daily.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("day"), "events"))).alias("days"),
                 F.sum("events").alias("total"))
            .where(F.col("total") * gain > opening)
            .select(key, "total", F.explode(periods("days.day", "days.events")).alias("p"))
            .select(key, "total", F.col("p")[0].cast("int").alias("first"), F.col("p")[1].cast("int").alias("last"),
                    F.col("p")[2].alias("events")))
    expected = F.col("total") / F.lit(float(span)) * (F.col("last") - F.col("first") + 1)
    return rows.select(key, F.date_from_unix_date("first").alias("first_day"),
                       F.date_from_unix_date("last").alias("last_day"), "events", expected.alias("expected"),
                       (F.col("events") * gain - (times - 1) * expected - opening).alias("score"))
