"""Connected components and dense cores of an edge table.

Components are found by alternating star contraction.  The edges are rewritten until every vertex points straight at the smallest
vertex of its component.  A large-star step hangs the larger neighbours of a
vertex under the smallest one, a small-star step does the same for the smaller
neighbours; the length of a chain shrinks by a constant factor per pair of
steps, so the number of rounds grows with its logarithm.  Minima are taken by
map-side aggregation and joined back, so a hub with very many neighbours is
never gathered in one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.mining import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """(v, m) for every neighbour v > u, m being the smallest vertex around u."""
    both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang u and its smaller neighbours under the smallest of them; needs v < u."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(vertex, root) for each vertex of ``edges(src, dst)``; root is the smallest reachable.

    Self loops and rows with a null end are ignored.
    """
    links = reliable_checkpoint(
        edges.where("src != dst")
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    state = None
    while True:
        links = reliable_checkpoint(_small_star(_large_star(links)))
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("v").alias("vertex"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("vertex"), F.col("v").alias("root")).unionByName(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component, size): component is the smallest vertex id reachable."""
    loops = edges.where("src = dst").select(F.col("src").alias("vertex"), F.col("src").alias("root"))
    roots = component_roots(edges)
    labels = roots.unionByName(loops.join(roots, "vertex", "left_anti").distinct())
    sizes = labels.groupBy("root").agg(F.count("*").alias("size"))
    return (labels.join(sizes, "root")
            .select("vertex", F.col("root").alias("component"), F.col("size").cast("long")))


def dense_core(pairs: DataFrame, left: str, right: str, min_degree: int) -> DataFrame:
    """The largest subset of distinct ``pairs`` in which every value keeps ``min_degree`` partners.

    Values with too few partners are dropped until none is left; what remains
    does not depend on the order.  Adds ``<left>_degree`` and ``<right>_degree``.
    """
    def degrees(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(f"{key}_degree"))

    core = reliable_checkpoint(pairs.select(left, right))
    before, size = None, core.count()
    while size != before:
        for key in (left, right):
            kept = degrees(core, key).where(F.col(f"{key}_degree") >= min_degree)
            core = core.join(kept, key, "left_semi")
        core = reliable_checkpoint(core)
        before, size = size, core.count()
    return core.join(degrees(core, left), left).join(degrees(core, right), right)
