"""The best items of every user by the dot product of their factors, seen items left out.

Every user has to meet every item, as no bound on the products rules out
enough items when factors point in all directions.  So the users are dealt into
groups, and the items pass by each group in blocks.  A group keeps only its
``k`` best items per user, and whatever does not beat the last of them is gone
after one comparison.  Memory is bounded by the size of a group and of a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_USERS = 1 << 17
BLOCK_ITEMS = 4096
CHUNK_USERS = 128
LANES = 128

USER, SEEN, BLOCK = range(3)
NO_ITEM = np.iinfo(np.int32).max


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int, *, group_users: int = GROUP_USERS,
                block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(u, b, rank, score): the ``k`` items of greatest product per user, without those in ``seen``.

    ``users`` and ``items`` hold (id int, features array<float>) with one row
    per id, ``seen`` holds (u int, b int).  Equal scores rank by item id.
    """
    cores = users.sparkSession.sparkContext.defaultParallelism
    groups = max(-(-users.count() // group_users), 2 * cores)
    no_vector = F.lit(None).cast("array<float>")
    blocks = (items.withColumn("block", F.floor(F.col("id") / block_items)).repartition(cores, "block")
              .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("id", "features"))).alias("i"))
              .select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("g"), F.lit(BLOCK).alias("kind"),
                      F.col("i.id").alias("ids"), F.flatten("i.features").alias("vector")))
    rows = (users.select(F.pmod("id", F.lit(groups)).alias("g"), F.lit(USER).alias("kind"),
                         F.array("id").alias("ids"), F.col("features").alias("vector"))
            .unionByName(seen.select(F.pmod("u", F.lit(groups)).alias("g"), F.lit(SEEN).alias("kind"),
                                     F.array("u", "b").alias("ids"), no_vector.alias("vector")))
            .unionByName(blocks))
    return (rows.repartitionById(groups, F.col("g")).sortWithinPartitions("g", "kind")
            .mapInArrow(_search(k), "u int, b int, rank int, score float"))


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best = None, _Best(k)
        for batch in batches:
            g, kind = (batch.column(c).to_numpy() for c in ("g", "kind"))
            cuts = np.flatnonzero((np.diff(g) != 0) | (np.diff(kind) != 0)) + 1
            for start, end in pairwise([0, *cuts.tolist(), len(g)] if len(g) else []):
                if g[start] != group:
                    yield from best.rows()
                    group, best = g[start], _Best(k)
                ids, vectors = (batch.column(c).slice(start, end - start) for c in ("ids", "vector"))
                if kind[start] == USER:
                    best.users.append(ids.flatten().to_numpy())
                    best.vectors.append(vectors.flatten().to_numpy().reshape(end - start, -1))
                elif kind[start] == SEEN:
                    best.seen.append(ids.flatten().to_numpy().reshape(-1, 2))
                elif best.users:
                    for i, v in zip(ids, vectors):
                        best.offer(i.values.to_numpy(), v.values.to_numpy().reshape(len(i), -1))
        yield from best.rows()
    return search


class _Best:
    """The ``k`` best unseen items so far of each user of a group."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.users, self.vectors, self.seen = [], [], []
        self.scores = None

    def _begin(self) -> None:
        users = np.concatenate(self.users)
        order = np.argsort(users)
        self.ids, self.factors = users[order], np.concatenate(self.vectors)[order]
        self.lengths = np.linalg.norm(self.factors, axis=1)
        seen = np.concatenate([np.empty((0, 2), np.int32), *self.seen])
        seen = seen[np.argsort(seen[:, 1])]
        self.seen_rows, self.seen_items = np.searchsorted(self.ids, seen[:, 0]), seen[:, 1]
        self.vectors = self.seen = None
        self.scores = np.full((len(users), self.k), -np.inf, np.float32)
        self.items = np.full((len(users), self.k), NO_ITEM, np.int32)

    def offer(self, ids: np.ndarray, factors: np.ndarray) -> None:
        """Take in the items ``ids``, which are sorted."""
        if self.scores is None:
            self._begin()
        among = slice(*np.searchsorted(self.seen_items, [ids[0], ids[-1] + 1]))
        rows, items = self.seen_rows[among], self.seen_items[among]
        columns = np.searchsorted(ids, items)
        known = ids[columns] == items
        order = np.argsort(rows[known])
        rows, columns = rows[known][order], columns[known][order]
        # The matrix product rounds otherwise than the scores, by no more than this per unit of a user's length.
        slack = 2 * factors.shape[1] * np.finfo(np.float32).eps * np.linalg.norm(factors, axis=1).max()
        # Columns are dealt into lanes; only lanes whose greatest product is good enough are looked through.
        width = -(-len(ids) // LANES) * LANES
        across = np.zeros((factors.shape[1], width), np.float32)
        across[:, :len(ids)] = factors.T
        products = np.empty((CHUNK_USERS, width), np.float32)
        for start in range(0, len(self.ids), CHUNK_USERS):
            end = min(start + CHUNK_USERS, len(self.ids))
            chunk = np.matmul(self.factors[start:end], across, out=products[:end - start])
            chunk[:, len(ids):] = -np.inf
            here = slice(*np.searchsorted(rows, [start, end]))
            chunk[rows[here] - start, columns[here]] = -np.inf
            lanes = chunk.reshape(end - start, -1, LANES)
            peaks = lanes.max(axis=1)
            least = self.scores[start:end, -1]
            if np.isneginf(least).any():
                # k lanes with a peak of at least x hold k items of at least x
                pool = peaks if LANES >= self.k else chunk
                if pool.shape[1] >= self.k:
                    least = np.maximum(least, np.partition(pool, -self.k, axis=1)[:, -self.k])
            least = np.maximum(least - slack * self.lengths[start:end], np.finfo(np.float32).min)
            row, lane = np.nonzero(peaks >= least[:, None])
            if len(row):
                at, place = np.nonzero(lanes[row, :, lane] >= least[row, None])
                column = place * LANES + lane[at]
                self._merge(row[at] + start, ids[column], factors[column])

    def _merge(self, rows: np.ndarray, items: np.ndarray, factors: np.ndarray) -> None:
        # Summed in the order of the factors, so that a score depends on nothing but its user and item.
        parts = self.factors[rows] * factors
        scores = np.zeros(len(rows), np.float32)
        for f in range(parts.shape[1]):
            scores += parts[:, f]
        touched, group = np.unique(rows, return_inverse=True)
        group = np.concatenate([np.repeat(np.arange(len(touched)), self.k), group])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        items = np.concatenate([self.items[touched].ravel(), items])
        order = np.lexsort((items, -scores, group))
        sizes = np.bincount(group)
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kept = order[place < self.k]
        self.scores[touched] = scores[kept].reshape(-1, self.k)
        self.items[touched] = items[kept].reshape(-1, self.k)

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self.scores is None:
            return
        for start in range(0, len(self.ids), 1 << 13):
            part = slice(start, start + (1 << 13))
            row, place = np.nonzero(self.items[part] != NO_ITEM)
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[part][row]), pa.array(self.items[part][row, place]),
                 pa.array((place + 1).astype(np.int32)), pa.array(self.scores[part][row, place])],
                ["u", "b", "rank", "score"])
