"""Hard negatives: for an anchor and a positive, the best-scoring rows of other labels.

Vectors become integers, and scores are their exact inner products.  For each row the
cosines of its angles to a few reference directions at right angles to each other are
stored.  Two vectors' angles to these directions confine the angle between them, by the
triangle inequality on the sphere: their cosine differs from the part seen through the
references by at most the product of what the references miss.  Multiplied by the norms
this bounds the score, with room for rounding.  Only pairs whose bounds overlap the range
that an anchor still looks for are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.ranking import BestRows
from eventloom.llm.staging import staged

_SLACK = 1e-9
#: Pairs of an anchor and a row looked at together: 32 MB for a table of their scores.
_PAIRS = 4_000_000
_STORED = ("vec_id bigint, label bigint, asks boolean, vector binary, seen binary, missed double, "
           "norm double")


class Vectors:
    """Integer vectors of one length with their norms and stored angles."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.frombuffer(b"".join(rows["vector"]), "<i8").reshape(len(rows), -1)
        self.seen = np.frombuffer(b"".join(rows["seen"]), "<f8").reshape(len(rows), -1)
        self.missed, self.norms = rows["missed"].to_numpy(), rows["norm"].to_numpy()

    def take(self, some) -> Vectors:
        out = object.__new__(Vectors)
        out.__dict__.update({name: values[some] for name, values in vars(self).items()})
        return out


def score_bounds(a: Vectors, b: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of every pair, from angles and norms alone."""
    middle = a.seen @ b.seen.T
    spread = a.missed[:, None] * b.missed + _SLACK
    scale = a.norms[:, None] * b.norms
    return (middle - spread) * scale, (middle + spread) * scale


def exact_scores(a: Vectors, b: Vectors) -> np.ndarray:
    """Integer inner products of all pairs."""
    if a.norms.max() * b.norms.max() < 2 ** 52:  # no partial sum leaves a double's integers
        return (a.vectors.astype(np.float64) @ b.vectors.T.astype(np.float64)).astype(np.int64)
    return a.vectors @ b.vectors.T


def scored_pairs(a: Vectors, b: Vectors, least: np.ndarray, most: np.ndarray,
                 allowed: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place in ``a``, place in ``b``, score) of pairs that can score in [``least``, ``most``]."""
    low, high = score_bounds(a, b)
    i, j = np.nonzero((high >= least[:, None]) & (low <= most[:, None]) & allowed)
    if len(i) > low.size // 50:  # one product of whole tables is faster than many single ones
        scores = exact_scores(a, b)[i, j]
    else:
        scores = np.einsum("ij,ij->i", a.vectors[i], b.vectors[j])
    keep = (scores >= least[i]) & (scores <= most[i])
    return i[keep], j[keep], scores[keep]


def reference_directions(rows: pd.DataFrame, count: int) -> dict[int, np.ndarray]:
    """Per vector length the ``count`` directions in which the given vectors extend most."""
    out = {}
    for size, part in rows.groupby(rows["embedding"].map(len)):
        some = np.array(part["embedding"].tolist(), np.float64)
        some /= np.maximum(np.abs(some).max(axis=1, keepdims=True), 1e-300)
        out[size] = np.linalg.svd(some, full_matrices=False)[2][:count].T
    return out


def stored_angles(rows: DataFrame, scale: int, references: int, sample: int) -> DataFrame:
    """Rows with integer vectors, norms and stored angles in place of ``embedding``.

    The reference directions come from at most ``sample`` rows.  They decide how many pairs
    can be skipped, never the result.
    """
    fitted = reference_directions(rows.select("embedding").limit(sample).toPandas(), references)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                whole = np.floor(scale * np.array(part["embedding"].tolist(), np.float64))
                norms = np.sqrt((whole * whole).sum(axis=1))
                if norms.max(initial=0) >= 2 ** 31:
                    raise ValueError("vectors are too long for scores in 64-bit integers")
                axes = fitted.get(size, np.zeros((size, 0)))
                seen = whole @ axes / np.maximum(norms, 1)[:, None]
                missed = np.sqrt(np.maximum(0, 1 - (seen * seen).sum(axis=1)) + _SLACK)
                yield part[["vec_id", "label", "asks"]].assign(**{
                    "norm": norms, "missed": missed,
                    "vector": [v.tobytes() for v in whole.astype("<i8")],
                    "seen": [v.tobytes() for v in seen.astype("<f8")]})

    return rows.mapInPandas(store, _STORED)


def _best_per_slot(stored: DataFrame, anchors: pd.DataFrame, slots: int, k: int,
                   look: Callable[[Vectors, np.ndarray, Vectors, BestRows], None]) -> DataFrame:
    """The ``k`` best rows per slot (``slot``, ``vec_id``, ``score``, ``rank``) of one block of anchors.

    Each task passes its rows by the anchors in slices and returns its best; ``look`` offers
    the rows of a slice to the slots of the anchors given by their places.
    """
    shared = stored.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = shared.value
        groups = {size: (Vectors(part), part.index.to_numpy())
                  for size, part in asked.groupby(asked["vector"].map(len))}
        best = BestRows(slots, k)
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                if size not in groups:
                    continue
                ask, places = groups[size]
                step = max(1, _PAIRS // len(places))
                for start in range(0, len(part), step):
                    look(ask, places, Vectors(part.iloc[start:start + step]), best)
        yield pd.DataFrame({"slot": best.slot, "vec_id": best.id, "score": best.score})

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return (stored.mapInPandas(search, "slot bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _positives(stored: DataFrame, anchors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best other rows with each anchor's label; at most ``k`` times its rows."""

    def look(ask: Vectors, places: np.ndarray, rows: Vectors, best: BestRows) -> None:
        for label in np.intersect1d(ask.labels, rows.labels):
            mine, theirs = np.flatnonzero(ask.labels == label), np.flatnonzero(rows.labels == label)
            a, b = ask.take(mine), rows.take(theirs)
            least = best.least[places[mine]]
            i, j, score = scored_pairs(a, b, least, np.full(len(mine), np.iinfo(np.int64).max),
                                       a.ids[:, None] != b.ids)
            best.offer(places[mine[i]], score, b.ids[j])

    return _best_per_slot(stored, anchors, len(anchors), k, look).toPandas()


def _negatives(stored: DataFrame, anchors: pd.DataFrame, positives: pd.DataFrame, k: int,
               low: int, high: int) -> DataFrame:
    """The ``k`` best rows of other labels for each row of ``positives``, inside its range."""
    goal = positives["score"].to_numpy().astype(object)  # whole numbers of any size
    floor = np.array([-(-low * g // 100) for g in goal], np.int64)
    cap = np.array([high * g // 100 for g in goal], np.int64)
    # The slots of each anchor, one column per rank; the extra last slot finds nothing.
    slots = np.full((len(anchors), positives["rank"].max()), len(positives))
    slots[positives["slot"], positives["rank"] - 1] = np.arange(len(positives))
    floor, cap = np.append(floor, 1), np.append(cap, 0)

    def look(ask: Vectors, places: np.ndarray, rows: Vectors, best: BestRows) -> None:
        wanted, least = slots[places], np.maximum(floor, best.least)
        open_slots = least[wanted] <= cap[wanted]
        i, j, score = scored_pairs(
            ask, rows, np.where(open_slots, least[wanted], np.iinfo(np.int64).max).min(axis=1),
            np.where(open_slots, cap[wanted], np.iinfo(np.int64).min).max(axis=1),
            ask.labels[:, None] != rows.labels)
        for column in wanted.T:
            slot = column[i]
            keep = (score >= least[slot]) & (score <= cap[slot])
            best.offer(slot[keep], score[keep], rows.ids[j[keep]])

    return _best_per_slot(stored, anchors, len(positives) + 1, k, look)


def mine_hard_negatives(table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256, vec_id: str = "vec_id",
                        embedding: str = "embedding", label: str = "label", references: int = 16,
                        sample: int = 5000, block_anchors: int = 20_000) -> DataFrame:
    """Hard negatives for the rows of ``table`` where ``anchors`` is true.

    A component x counts as floor(``scale`` * x), and a score is the inner product with the
    anchor.  Each anchor's ``positives`` best other rows of its label are its positives.  For
    each of them the ``negatives`` best rows of other labels are returned whose score is from
    ``low`` to ``high`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank`` from
    1, ``negative_id``, ``positive_score``, ``negative_score``.  Ties go to the smaller id.  A
    positive with a negative score has no such rows.

    Rows with a null id or label, a null vector, or a null or non-finite component take no
    part; a zero vector does.  Vectors of different lengths never meet.  Repeated rows count
    each, but a row never meets its own id, and a repeated anchor asks once.  Vectors longer
    than 2**31 after scaling raise an error, as scores would not fit 64 bits.

    The anchors are handled in blocks of about ``block_anchors``, each with a pass over the
    stored vectors, so no task and not the driver holds more of them.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).cast("bigint").alias("label"),
                         F.coalesce(anchors, F.lit(False)).alias("asks"), F.col(embedding).alias("embedding"))
            .where("vec_id is not null and label is not null and size(embedding) > 0").where(finite))
    stored = staged(stored_angles(rows, scale, references, sample))
    asking = stored.where("asks")
    blocks = max(1, -(-asking.count() // block_anchors))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    spark, results = table.sparkSession, []
    for b in range(blocks):
        asked = (asking.where(block == b).toPandas().sort_values(["vec_id", "label", "vector"])
                 .drop_duplicates("vec_id").reset_index(drop=True))
        found = _positives(stored, asked, positives) if len(asked) else pd.DataFrame()
        if not len(found):
            continue
        names = spark.createDataFrame(pd.DataFrame({
            "slot": np.arange(len(found)), "anchor_id": asked["vec_id"].to_numpy()[found["slot"]],
            "positive_id": found["vec_id"], "positive_score": found["score"]}))
        results.append(_negatives(stored, asked, found, negatives, low, high).join(names, "slot").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    empty = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, "
                                      "negative_id bigint, positive_score bigint, negative_score bigint")
    return reduce(DataFrame.unionByName, results, empty)
