"""Exact frequent-itemset mining.

Three methods give the same frequent sets:

``apriori``
    Level-wise mining on pair rows.  Level ``k`` keeps an *occurrence* table,
    one row per basket and frequent k-set found in it.  Each level counts the
    one-item extensions of the occurrences with map-side partial aggregation,
    keeps the sets at or above the threshold and semi-joins the extensions to
    them.  Only sets that occur in some basket are generated, and items that
    are not frequent on their own are dropped before the first extension.
``son``
    Savasere-Omiecinski-Navathe: mine each chunk of baskets at a lowered
    threshold (pass 1, the *candidates*), then count the candidates over all
    baskets (pass 2).  See :mod:`cobasket.operators.son`.
``fpgrowth``
    Spark MLlib's parallel FP-Growth.

How an occurrence is extended depends on its basket's width ``w`` (after
infrequent items are dropped):

* ``w <= split_width``: the occurrence row carries the basket's items after
  its last item (``tail``), so extension is an in-row ``posexplode`` with no
  shuffle at all.
* wider baskets (a hot user or business): the occurrences are salted over
  ``ceil(w / split_width)`` join keys and the basket's items are replicated
  to each, so the quadratic extension work of one basket is spread over
  many tasks instead of landing in one.

Thresholds may differ per group (chunk, city, year); group columns are extra
keys everywhere.  Each finished level is materialised (by default a reliable
checkpoint in the session's checkpoint folder), which cuts the lineage and
survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType,
                               StructField, StructType)

from cobasket.operators.baskets import distinct_pairs
from cobasket.operators.common_items import MOST_ITEMS, common_item_levels
from cobasket.session import checkpoint_root

DEFAULT_SPLIT_WIDTH = 1024
DEFAULT_CHECKPOINT_INTERVAL = 4
#: Sets that need at least this part (one in so many) of the baskets are counted on bitmaps.
COMMON_SHARE = 1_000

Threshold = int | DataFrame | Callable[[int], int]
Materialize = Callable[[DataFrame, str], DataFrame]


def counted_schema(by_fields: Sequence[StructField] = ()) -> StructType:
    """Schema of a table of counted itemsets."""
    return StructType([*by_fields,
                       StructField("items", ArrayType(StringType(), False)),
                       StructField("size", IntegerType()),
                       StructField("support", LongType())])


def reliable_checkpoint(df: DataFrame, name: str = "") -> DataFrame:
    """Materialise ``df`` in the session's reliable checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_checkpoint = reliable_checkpoint


def apply_threshold(counts: DataFrame, min_support: Threshold,
                    by: Sequence[str] = ()) -> DataFrame:
    """Keep counts of at least the threshold (a number, or a table per group)."""
    if isinstance(min_support, DataFrame):
        t = min_support.select(*by, F.col("min_support").cast("long").alias("_min"))
        return (counts.join(t, list(by), "inner")
                .where(F.col("support") >= F.col("_min")).drop("_min"))
    return counts.where(F.col("support") >= F.lit(int(min_support)))


class Occurrences:
    """Initial occurrences of single items, split into narrow and wide baskets.

    ``occ``: by..., basket_id, n_salt, items, last, tail.  ``tail`` holds the
    basket's larger items for narrow baskets and is null for wide ones.
    ``wide_items``: by..., basket_id, n_salt, item for the wide baskets, or
    None when no basket is wider than ``split_width``.
    """

    def __init__(self, kept: DataFrame, by: Sequence[str], split_width: int,
                 may_be_wide: bool = True):
        by = list(by)
        widths = kept.groupBy(*by, "basket_id").agg(F.count("*").alias("_w"))
        wide = (widths.where(F.col("_w") > split_width)
                .select(*by, "basket_id",
                        F.ceil(F.col("_w") / F.lit(split_width)).cast("int").alias("n_salt")))
        has_wide = may_be_wide and not wide.isEmpty()
        narrow_pairs = kept.join(wide, [*by, "basket_id"], "left_anti") if has_wide else kept
        baskets = (narrow_pairs.groupBy(*by, "basket_id")
                   .agg(F.array_sort(F.collect_list("item")).alias("_b")))
        narrow = (baskets.select(*by, "basket_id", "_b",
                                 F.posexplode("_b").alias("_p", "item"))
                  .select(*by, "basket_id", F.lit(1).alias("n_salt"),
                          F.array("item").alias("items"), F.col("item").alias("last"),
                          _tail("_b", "_p")))
        if has_wide:
            self.wide_items = kept.join(wide, [*by, "basket_id"], "inner")
            wide_occ = self.wide_items.select(
                *by, "basket_id", "n_salt", F.array("item").alias("items"),
                F.col("item").alias("last"), F.lit(None).cast("array<string>").alias("tail"))
            self.occ = narrow.unionByName(wide_occ)
        else:
            self.wide_items = None
            self.occ = narrow
        self.by = by


def _tail(array_col: str, pos_col: str):
    return F.slice(array_col, F.col(pos_col) + 2,
                   F.size(array_col) - F.col(pos_col) - 1).alias("tail")


def extend_occurrences(occ: DataFrame, wide_items: DataFrame | None,
                       by: Sequence[str]) -> DataFrame:
    """Append one larger item of the same basket to every occurrence."""
    by = list(by)
    narrow = (occ.where(F.col("tail").isNotNull())
              .select(*by, "basket_id", "n_salt", "items", "tail",
                      F.posexplode("tail").alias("_p", "_next"))
              .select(*by, "basket_id", "n_salt",
                      F.concat("items", F.array("_next")).alias("items"),
                      F.col("_next").alias("last"), _tail("tail", "_p")))
    if wide_items is None:
        return narrow
    left = (occ.where(F.col("tail").isNull())
            .withColumn("_salt", F.pmod(F.xxhash64("items"), F.col("n_salt")).cast("int")))
    right = wide_items.select(*by, "basket_id", F.col("item").alias("_next"),
                              F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("_salt"))
    wide = (left.join(right, [*by, "basket_id", "_salt"], "inner")
            .where(F.col("_next") > F.col("last"))
            .select(*by, "basket_id", "n_salt",
                    F.concat("items", F.array("_next")).alias("items"),
                    F.col("_next").alias("last"),
                    F.lit(None).cast("array<string>").alias("tail")))
    return narrow.unionByName(wide)


def semi_join_stored(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``big`` rows whose keys are in ``small``, a cached table that has been filled.

    Spark knows the bytes of such a table and broadcasts it below
    ``spark.sql.autoBroadcastJoinThreshold``; ``big`` is then not shuffled.
    """
    return big.join(small.select(*keys), list(keys), "left_semi")


def extensible(occ: DataFrame) -> DataFrame:
    """Occurrences that a larger item of their basket may follow."""
    return occ.where(F.col("tail").isNull() | (F.size("tail") > 0))


def level_wise(pairs: DataFrame, min_support: Threshold, *, by: Sequence[str] = (),
               max_size: int | None = None, split_width: int = DEFAULT_SPLIT_WIDTH,
               checkpoint_interval: int = DEFAULT_CHECKPOINT_INTERVAL,
               materialize: Materialize | None = None,
               admit: Callable[[DataFrame], DataFrame] | None = None,
               resume_kept: DataFrame | None = None,
               resume_levels: Sequence[DataFrame] = (),
               resume_sets: Sequence[DataFrame] = ()) -> DataFrame:
    """Every set contained in at least the threshold of its group's baskets.

    ``pairs``: by..., basket_id, item.  Returns by..., items, size, support.
    ``min_support`` is a count, a table (by..., min_support) per group, or a
    function of the number of baskets N (counted on the persisted input, so
    the input is read once); with no baskets the result is empty.

    Each level is one Spark job: it extends the previous occurrences, counts,
    thresholds, and stores the surviving occurrences (persisted, and written
    as a reliable checkpoint every ``checkpoint_interval`` levels so the
    lineage stays short and a lost executor costs at most that many levels
    of recomputation).  When ``min_support`` is a function of N and comes to at
    least one in ``COMMON_SHARE`` baskets, the levels after the first are counted
    on bitmaps instead (:mod:`cobasket.operators.common_items`).  The small tables of each level's frequent sets are
    cached until the end, when their union is checkpointed and returned; no
    cached table outlives the call.

    ``admit``, when given, takes the frequent sets of a level (by..., items,
    support) and returns those to keep.  What it refuses is not extended, so it
    has to refuse every larger set as well.

    ``materialize(df, name)``, when given, stores each level durably instead
    (a restartable job writes tables): first its counted sets ``sets<k>``, then
    its occurrences, ``kept`` for level 1 and ``occ<k>`` from level 2.  A run
    resumes, without counting a finished level again, by passing them back as
    ``resume_sets``, ``resume_kept`` and ``resume_levels``.
    """
    by = list(by)
    n_baskets = None
    if resume_kept is None:
        pairs = distinct_pairs(pairs, by).persist(StorageLevel.MEMORY_AND_DISK)
        if callable(min_support) and not isinstance(min_support, DataFrame):
            n_baskets = int(pairs.agg(F.countDistinct("basket_id")).first()[0])
            min_support = min_support(n_baskets) if n_baskets else 1
        counts = pairs.groupBy(*by, "item").agg(F.count("*").alias("support"))
        frequent = apply_threshold(counts, min_support, by).persist()
        n_frequent = frequent.count()
        cached = [pairs, frequent]
        kept = semi_join_stored(pairs, frequent, [*by, "item"])
        may_be_wide = n_frequent > split_width
        levels = [frequent.select(*by, F.array("item").alias("items"), F.lit(1).alias("size"),
                                  F.col("support").cast("long"))]
        if (n_baskets and not by and not materialize and n_frequent <= MOST_ITEMS
                and min_support * COMMON_SHARE >= n_baskets):
            for k, found in enumerate(common_item_levels(pairs, frequent, min_support, max_size, admit), 2):
                levels.append(found.select("items", F.lit(k).alias("size"), "support"))
            return _release(_finish(levels, by), cached, materialize)
        if materialize:
            levels = [materialize(levels[0], "sets1")]
            kept = materialize(kept, "kept")
        elif may_be_wide:
            kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(kept)
    else:
        cached = []
        kept = resume_kept
        levels = list(resume_sets)
        n_frequent = levels[0].count()
        may_be_wide = n_frequent > split_width
    if n_frequent == 0:
        return _release(_finish(levels, by), cached, materialize)
    # A basket holds at most as many frequent items as there are, so the
    # scan for wide baskets is needed only when that number is large.
    init = Occurrences(kept, by, split_width, may_be_wide)
    occ, owned = extensible(init.occ), None
    if resume_levels:
        occ = resume_levels[-1]
    k = 1 + len(resume_levels)
    while max_size is None or k < max_size:
        k += 1
        wide_items = init.wide_items
        if wide_items is not None and k > 2:
            surviving = occ.select(*by, F.explode("items").alias("item")).distinct()
            wide_items = wide_items.join(surviving, [*by, "item"], "left_semi")
        cand = extend_occurrences(occ, wide_items, by)
        counts = cand.groupBy(*by, "items").agg(F.count("*").alias("support"))
        frequent = apply_threshold(counts, min_support, by)
        frequent = (admit(frequent) if admit else frequent).persist()
        cached.append(frequent)
        if frequent.count() == 0:
            break
        counted = frequent.select(*by, "items", F.lit(k).alias("size"), F.col("support").cast("long"))
        levels.append(materialize(counted, f"sets{k}") if materialize else counted)
        if k == max_size:  # no further level reads the occurrences
            break
        nxt = semi_join_stored(extensible(cand), frequent, [*by, "items"])
        if materialize:
            nxt, stored = materialize(nxt, f"occ{k}"), None
        elif checkpoint_interval and k % checkpoint_interval == 0:
            nxt, stored = reliable_checkpoint(nxt), None
        else:
            nxt = stored = nxt.persist(StorageLevel.MEMORY_AND_DISK)
            nxt.count()
        if owned is not None:
            owned.unpersist()
        owned = stored
        occ = nxt
    if owned is not None:
        cached.append(owned)
    return _release(_finish(levels, by), cached, materialize)


def _release(result: DataFrame, cached: Sequence[DataFrame], materialize: Materialize | None) -> DataFrame:
    """``result`` in durable storage, where ``materialize`` has put it already, and nothing cached."""
    if not materialize:
        result = reliable_checkpoint(result)
    for table in cached:
        table.unpersist()
    return result


def _finish(levels: list[DataFrame], by: Sequence[str]) -> DataFrame:
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(*by, "items", F.col("size").cast("int"), F.col("support").cast("long"))


def fpgrowth(pairs: DataFrame, min_support: int, n_baskets: int) -> DataFrame:
    """Frequent sets by MLlib's parallel FP-Growth (no grouping).

    FP-Growth takes a fraction; ``(s - 0.5) / N`` keeps a set whose support is
    exactly ``s`` despite rounding, and the result is filtered exactly.
    """
    from pyspark.ml.fpm import FPGrowth

    spark = pairs.sparkSession
    if n_baskets == 0 or min_support > n_baskets:
        return spark.createDataFrame([], counted_schema())
    baskets = (distinct_pairs(pairs).groupBy("basket_id")
               .agg(F.collect_list("item").alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=(min_support - 0.5) / n_baskets,
                     minConfidence=1.0).fit(baskets)
    return (model.freqItemsets
            .where(F.col("freq") >= min_support)
            .select(F.array_sort("items").alias("items"),
                    F.size("items").cast("int").alias("size"),
                    F.col("freq").cast("long").alias("support")))


def frequent_itemsets(pairs: DataFrame, min_support: Threshold, *, method: str = "apriori",
                      by: Sequence[str] = (), max_size: int | None = None,
                      split_width: int = DEFAULT_SPLIT_WIDTH, **son_options) -> DataFrame:
    """Exactly the sets with support >= ``min_support``, by the chosen method."""
    if method == "apriori":
        return level_wise(pairs, min_support, by=by, max_size=max_size,
                          split_width=split_width)
    if method == "son":
        from cobasket.operators.son import son_frequent_itemsets
        if by or isinstance(min_support, DataFrame):
            raise ValueError("son mining takes one group and one threshold")
        return son_frequent_itemsets(pairs, int(min_support), split_width=split_width,
                                     **son_options)
    if method == "fpgrowth":
        if by or isinstance(min_support, DataFrame):
            raise ValueError("fpgrowth mines one group with one threshold")
        from cobasket.operators.baskets import count_baskets_value
        return fpgrowth(pairs, int(min_support), count_baskets_value(pairs))
    raise ValueError(f"unknown mining method {method!r}")
