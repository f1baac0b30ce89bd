"""Nearest neighbours by counting collisions in windows around the query.

Every vector is projected on a set of random lines, and each line keeps its values
sorted.  A query opens a window around its own value on every line.  A vector that falls
into enough of the windows is compared exactly.  The windows widen step by step (virtual
rehashing: the same sorted arrays serve all widths) until the neighbours found are so near
that closer ones would have collided already.

The vectors are dealt into blocks that fit in memory, each with its own arrays; the
queries visit every block, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.vectors import unit_rows, usable


class CollisionIndex:
    """Sorted projections of one block of unit vectors."""

    def __init__(self, ids: np.ndarray, unit: np.ndarray, lines: int = 64, share: float = 0.54):
        self.ids, self.unit = ids, unit
        self.axes = np.random.default_rng(unit.shape[1]).standard_normal((unit.shape[1], lines))
        values = unit @ self.axes
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)
        self.needed = int(share * lines)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of about the ``k`` nearest vectors other than ``own``."""
        center, count = query @ self.axes, np.zeros(len(self.ids), np.int64)
        middle = [int(np.searchsorted(v, c)) for v, c in zip(self.values, center, strict=True)]
        left, right, half = list(middle), list(middle), 0.1
        scores = np.full(len(self.ids), -np.inf)
        skip = self.ids == own
        while True:
            fresh = []
            for i, (values, c) in enumerate(zip(self.values, center, strict=True)):
                low, high = np.searchsorted(values, (c - half, c + half))
                fresh += [self.order[i, low:left[i]], self.order[i, right[i]:high]]
                left[i], right[i] = min(low, left[i]), max(high, right[i])
            count += np.bincount(np.concatenate(fresh), minlength=len(count))
            new = np.flatnonzero((count >= self.needed) & np.isneginf(scores) & ~skip)
            scores[new] = (self.unit[new] * query).sum(axis=1)
            found = np.flatnonzero(~np.isneginf(scores))
            if len(found) >= min(k, len(self.ids) - skip.sum()):
                best = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
                # Vectors within this distance fall into the windows of nearly 2/3 of the lines.
                if not len(best) or 2 - 2 * scores[best[-1]] <= (half / 0.95) ** 2 or half > 8:
                    return self.ids[best], scores[best]
            half *= 1.3


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
                    embedding: str = "embedding", block_rows: int = 50_000) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each row of ``queries``, by cosine.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id, and a row never finds its own id.  Vectors that are null, zero or not finite take
    no part, and only vectors of the same length are compared.  Memory per task is bounded
    by ``block_rows``; small tables are cut into one block per core.
    """
    rows = usable(table, vec_id, embedding).where("vec_id is not null")
    asked = usable(queries, vec_id, embedding).where("vec_id is not null")
    blocks = max(table.sparkSession.sparkContext.defaultParallelism,
                 -(-table.count() // block_rows))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    sent = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    width = F.size("embedding").alias("width")
    stream = (placed.select("block", width, F.lit(0).alias("asks"), "vec_id", "embedding")
              .unionByName(sent.select(F.col("block").cast("bigint").alias("block"), width,
                                       F.lit(1).alias("asks"), "vec_id", "embedding"))
              .repartition(blocks, "block", "width")
              .sortWithinPartitions("block", "width", "asks", "vec_id"))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, index = None, [], None
        for batch in batches:
            for (block, width, asks), part in batch.groupby(["block", "width", "asks"], sort=True):
                if (block, width) != key:
                    key, held, index = (block, width), [], None
                unit, ids = unit_rows(part["embedding"]), part["vec_id"].to_numpy()
                if not asks:
                    held.append((ids, unit))
                    continue
                if held and index is None:
                    index = CollisionIndex(*map(np.concatenate, zip(*held, strict=True)))
                if index:
                    found = [index.search(own, query, k) for own, query in zip(ids, unit, strict=True)]
                    yield pd.DataFrame({
                        "query_id": np.repeat(ids, [len(f[0]) for f in found]),
                        "vec_id": np.concatenate([f[0] for f in found]),
                        "score": np.concatenate([f[1] for f in found])})

    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (stream.mapInPandas(answer, "query_id bigint, vec_id bigint, score double")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
