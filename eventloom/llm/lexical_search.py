"""Ranked lexical search: integer impact scores, pruned by the lengths of impact vectors.

Each document is a vector of term impacts, saturating term frequencies damped by the
document's length, and each item a vector of term weights; the score is their inner
product.  Documents are sorted by the length of their vectors and cut into buckets.  By the
Cauchy-Schwarz inequality a bucket whose longest vector can't reach the scores already
found for an item is skipped, and so is every later one.  Inside a bucket, the item's
heaviest terms are scored first, and documents that can't make up the rest are dropped.
Only survivors get the exact score, in 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.ranking import BestRows
from eventloom.llm.staging import staged

#: Every ASCII character but letters and digits separates terms; only A-Z are lowered.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Room that bounds computed in double precision leave for rounding.
_SLACK = 1 + 1e-9


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def count_terms(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document ``n`` (all its terms) and its counts of the ``vocabulary``'s terms.

    ``terms`` and ``counts`` are little-endian 32-bit integers, so a document takes a
    fraction of its text's size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for value in batch["text"]:
                found = terms(value)
                known = np.fromiter((i for i in map(number, found) if i is not None), np.int32)
                ids, counts = np.unique(known, return_counts=True)
                rows.append((len(found), ids.astype("<i4").tobytes(), counts.astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"]).assign(doc_id=batch["doc_id"])

    return (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
            .where("doc_id is not null")
            .mapInPandas(count, "doc_id bigint, n bigint, terms binary, counts binary"))


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` vocabulary terms."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=size)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": held, "df": total[held]})

    rows = (counted.select("terms").mapInPandas(add, "term bigint, df bigint")
            .groupBy("term").agg(F.sum("df").alias("df")).toPandas())
    out = np.zeros(size, np.int64)
    out[rows["term"].to_numpy(np.int64)] = rows["df"].to_numpy(np.int64)
    return out


class Item:
    """An item's vocabulary terms and weights, heaviest first."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        order = np.argsort(-weights, kind="stable")
        self.ids, self.weights = ids[order], weights[order]
        squares = np.cumsum(self.weights.astype(np.float64) ** 2)
        self.length = math.sqrt(squares[-1]) if len(ids) else 0.0
        #: The first terms that hold most of the length, and the length of the others.
        self.heavy = int(np.searchsorted(squares, 0.8 * self.length ** 2)) + 1
        self.rest = math.sqrt(max(0.0, self.length ** 2 - squares[self.heavy - 1])) if len(ids) else 0.0


class Bucket:
    """Impact vectors of similar length, with a list of documents per term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray,
                 impact: np.ndarray):
        order = np.argsort(term, kind="stable")
        self.ids, self.lengths = ids, lengths
        self.doc, self.term, self.impact = doc[order], term[order], impact[order]

    def score(self, item: Item, some: slice) -> np.ndarray:
        """Exact integer scores over ``some`` of the item's terms."""
        total = np.zeros(len(self.ids), np.int64)
        low = np.searchsorted(self.term, item.ids[some])
        high = np.searchsorted(self.term, item.ids[some], "right")
        for start, end, weight in zip(low, high, item.weights[some], strict=True):
            total[self.doc[start:end]] += weight * self.impact[start:end]
        return total

    def search(self, item: Item, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that score ``least`` or more."""
        score = self.score(item, slice(0, item.heavy))
        alive = np.flatnonzero((score + item.rest * self.lengths) * _SLACK >= least)
        if len(alive):
            score += self.score(item, slice(item.heavy, None))
        alive = alive[score[alive] >= least]
        return alive, score[alive]


def buckets(batch: pd.DataFrame, documents: int, total: int, rows: int) -> Iterator[Bucket]:
    """The batch's impact vectors in buckets of ``rows``, longest vectors first."""
    term = np.frombuffer(b"".join(batch["terms"]), "<i4").astype(np.int64)
    count = np.frombuffer(b"".join(batch["counts"]), "<i4").astype(np.int64)
    doc = np.repeat(np.arange(len(batch)), batch["terms"].map(len).to_numpy() // 4)
    damping = 100 - 25 + 25 * batch["n"].to_numpy() * documents // max(total, 1)
    impact = 1_000_000_000 * count // (1000 * count + 12 * damping[doc])
    lengths = np.sqrt(np.bincount(doc, impact.astype(np.float64) ** 2, len(batch)))
    order = np.argsort(-lengths, kind="stable")
    place = np.empty(len(batch), np.int64)
    place[order] = np.arange(len(batch))
    spot, ids = place[doc], batch["doc_id"].to_numpy()[order]
    by_place = np.argsort(spot, kind="stable")
    term, impact, spot = term[by_place], impact[by_place], spot[by_place]
    for start in range(0, len(batch), rows):
        low, high = np.searchsorted(spot, (start, start + rows))
        yield Bucket(ids[start:start + rows], lengths[order[start:start + rows]],
                     spot[low:high] - start, term[low:high], impact[low:high])


def _search(docs: DataFrame, items: pd.DataFrame, k: int, doc_id: str, text: str,
            bucket_rows: int) -> DataFrame:
    """The search for one bounded block of items."""
    spark, held = docs.sparkSession, [terms(t) for t in items["text"]]
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for found in held for t in found))}
    counted = staged(count_terms(docs, doc_id, text, vocabulary))
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                        for df in document_frequencies(counted, len(vocabulary)).tolist()], np.int64)
    asked = []
    for found in held:
        ids, repeats = np.unique([vocabulary[t] for t in found] or np.empty(0, np.int64),
                                 return_counts=True)
        asked.append(Item(ids.astype(np.int64), weights[ids.astype(np.int64)] * repeats))
    shared = spark.sparkContext.broadcast(asked)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = shared.value
        best = BestRows(len(wanted), k)
        best.least[:] = 1  # a score of 0 is no match
        for batch in batches:
            for bucket in buckets(batch, documents, total, bucket_rows):
                found = []
                longest = bucket.lengths[0] * _SLACK
                for slot, item in enumerate(wanted):
                    if item.length * longest < best.least[slot]:
                        continue
                    places, scores = bucket.search(item, best.least[slot])
                    found.append((np.full(len(places), slot), scores, bucket.ids[places]))
                if found:
                    best.offer(*map(np.concatenate, zip(*found, strict=True)))
        yield pd.DataFrame({"slot": best.slot, "doc_id": best.id, "score": best.score})

    names = spark.createDataFrame(
        [(slot, None if pd.isna(i) else int(i)) for slot, i in enumerate(items["item_id"])],
        "slot bigint, item_id bigint")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "doc_id")
    return (counted.where("length(terms) > 0")
            .mapInPandas(search, "slot bigint, doc_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(names, "slot").select("item_id", "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id",
                     text: str = "text", item_id: str = "item_id", item_text: str = "text",
                     block_items: int = 5000, bucket_rows: int = 1024) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z
    lowered.  Rare terms weigh more, and repeats in an item count.  Equal scores go to the
    smaller id; a document without any of an item's terms is never returned.

    Null and empty texts have no terms.  Equal rows of ``items`` are one item; rows that
    share an id but not a text are ranked each.  A repeated document appears once per row,
    and documents without an id are left out.  ``items`` are handled in blocks of about
    ``block_items``, each with one pass over the documents, so neither the driver nor a task
    holds more of them.
    """
    asked = staged(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
                   .distinct())
    blocks = max(1, -(-asked.count() // block_items))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [
        _search(docs, asked.where(block == b).toPandas(), k, doc_id, text, bucket_rows)
        for b in range(blocks)])
