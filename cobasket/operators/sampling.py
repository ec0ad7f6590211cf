"""Frequent sets estimated from a sample of the baskets, with bounds that hold for every set.

Every basket is kept with probability ``f``.  A set's sample support then
leaves ``f`` times its true support by more than a share ``error`` with a
probability that Chernoff's bound limits.  A basket of ``w`` items contains
``2^w`` sets, so at most ``sum(2^w)`` sets occur at all, and allowing for that
many gives one rate at which all of them keep the bound together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.baskets import basket_sizes
from cobasket.operators.mining import level_wise

_SHARES = 1 << 30


def sampling_rate(pairs: DataFrame, min_support: int, error: float = 0.1, delta: float = 0.01) -> float:
    """Smallest share of the baskets that keeps every set's bound with probability 1 - ``delta``.

    The bound concerns supports of at least ``(1 - 2 * error) * min_support``;
    rarer sets stay below that with the same probability.
    """
    widths = basket_sizes(pairs).groupBy("n_items").agg(F.count("*").alias("n"))
    widest = widths.agg(F.max("n_items")).first()[0]
    if widest is None:
        return 1.0
    scaled = widths.agg(F.sum(F.col("n") * F.pow(F.lit(2.0), F.col("n_items") - widest))).first()[0]
    log_sets = widest * math.log(2) + math.log(scaled)
    needed = 3 * (math.log(2 / delta) + log_sets) / (error ** 2 * (1 - 2 * error) * min_support)
    return min(1.0, needed)


def sampled_itemsets(pairs: DataFrame, min_support: int, error: float = 0.1, delta: float = 0.01,
                     seed: int = 7) -> DataFrame:
    """(items, size, support) of the frequent sets, mined in a sample of the baskets.

    With probability 1 - ``delta`` every set of at least (1 + 2 * error) times
    the threshold is returned, none below (1 - 2 * error) times it, and each
    support is within a share ``error`` of the exact one.
    """
    rate = sampling_rate(pairs, min_support, error, delta)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "basket_id"), F.lit(_SHARES)) < F.lit(math.ceil(rate * _SHARES))
    mined = level_wise(pairs.where(drawn), max(1, math.ceil((1 - error) * rate * min_support)))
    return mined.select("items", "size", F.round(F.col("support") / F.lit(rate)).cast("long").alias("support"))
