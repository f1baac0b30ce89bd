"""Exact Jaccard join of documents over word n-grams, as a blocked sparse product.

The document by n-gram incidence is multiplied with its transpose one n-gram (column)
at a time: documents that share a column add one to their pair's overlap.  Two bounds
keep the product sparse.  Only the rarest quarter of a document's n-grams takes part,
because two sets that meet the threshold must share one of those.  A pair whose overlap
so far, plus all that could still follow, misses the overlap that its sizes demand is
discarded.  What remains is checked on the full sets.

Documents with equal sets form one class and enter the product once.  Large groups of
near copies share many columns; their documents are multiplied in dense blocks, which
return a spanning forest of the links instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventloom.llm.staging import small_side, staged
from eventloom.llm.text import shingle_set
from eventloom.operators.graph import connected_components


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit digest of a whole shingle set."""
    digest = xxh64_intdigest(shingles.tobytes())
    return digest - (1 << 64) if digest >> 63 else digest


def _texts(batch: pa.RecordBatch, name: str = "text", some: int = 250) -> Iterator[str | None]:
    """The texts of a column, of which only ``some`` are Python strings at a time."""
    column = batch.column(name)
    for start in range(0, len(column), some):
        yield from column.slice(start, some).to_pylist()


def _repeats(sets: list[np.ndarray], parts: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Values that several of the sorted ``sets`` hold, and how many do.

    Counted in ``parts`` ranges of values, so that only a part is copied at a time.
    """
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    cuts = [(0, *np.searchsorted(s, edges), len(s)) for s in sets]
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for i in range(parts):
        some = np.concatenate([s[c[i]:c[i + 1]] for s, c in zip(sets, cuts, strict=True)]
                              or [np.empty(0, np.uint64)])
        some.sort()
        twice = np.unique(some[1:][some[1:] == some[:-1]])
        found.append((twice, np.searchsorted(some, twice, "right") - np.searchsorted(some, twice)))
    values, counts = map(np.concatenate, zip(*found, strict=True))
    return values, counts


def shingle_classes(docs: DataFrame, doc_id: str, text: str, n: int) -> DataFrame:
    """Per row: ``doc_id``, the ``size`` of its shingle set and a ``set_key`` that equal sets share.

    ``copy`` tells apart the texts of rows that repeat an id.  The first row of every batch also reports the batch's ``rows`` and the shingles that
    several different sets of the batch hold, for ``common_shingles``.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, different = [], [], {}
            for value in _texts(batch):
                found = shingle_set(value, n)
                keys.append(_set_key(found))
                sizes.append(len(found))
                different.setdefault(keys[-1], found)
            if keys:
                values, counts = _repeats(list(different.values()))
                rest = [None] * (len(keys) - 1)
                lists = pa.list_(pa.int64())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"), "copy": batch.column("copy"),
                    "size": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(keys, pa.int64()), "rows": pa.array([len(keys), *rest], pa.int64()),
                    "often": pa.array([_signed(values), *rest], lists),
                    "docs": pa.array([counts, *rest], lists)})

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(text).alias("copy")).mapInArrow(
        describe, f"doc_id {kind}, copy bigint, size bigint, set_key bigint, rows bigint, "
                  "often array<bigint>, docs array<bigint>")


def common_shingles(classes: DataFrame, share: float) -> np.ndarray:
    """Sorted shingles found in more than about ``share`` of all documents.

    Only counts that repeat within a batch are summed, so shingles that occur once, most
    of them, are never shuffled.  A batch holds about 10,000 documents at any corpus size, so
    a shingle at the default share repeats in many batches, which report about half of its
    documents.  The list has at most 2 * (mean set size) / ``share`` entries.  It
    decides the order in which n-grams are used, never the result.
    """
    total = classes.agg(F.sum("rows")).first()[0] or 0
    rows = (classes.where("rows is not null")
            .select(F.explode(F.arrays_zip("often", "docs")).alias("r"))
            .groupBy("r.often").agg(F.sum("r.docs").alias("docs"))
            .where(F.col("docs") >= max(4, share * total / 2)).select("often").toPandas())
    return np.sort(rows["often"].to_numpy(np.int64).view(np.uint64))


def _needed(size: Column | int, percent: int) -> Column:
    """Least overlap of a set with any partner that meets the threshold."""
    return F.ceil(size * F.lit(percent) / F.lit(100))


def rare_shingles(docs: DataFrame, text: str, n: int, percent: int,
                  common: np.ndarray) -> DataFrame:
    """The sparse incidence: ``shingle``, ``set_key``, ``size`` for the n-grams that decide.

    Any two sets that meet the threshold share one of these.  Copies of a set within a
    task are written once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, done, columns, keys, sizes = shared.value, set(), [], [], []

        def rows() -> pa.RecordBatch:
            repeats = list(map(len, columns))
            arrays = [_signed(np.concatenate(columns)), np.repeat(np.array(keys, np.int64), repeats),
                      np.repeat(np.array(sizes, np.int64), repeats)]
            for held in (columns, keys, sizes):
                held.clear()
            return pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), ["shingle", "set_key", "size"])

        for value in (text for batch in batches for text in _texts(batch)):
            found = shingle_set(value, n)
            key = _set_key(found)
            if not len(found) or key in done:
                continue
            done.add(key)
            if len(often):
                at = np.minimum(np.searchsorted(often, found), len(often) - 1)
                is_common = often[at] == found
                found = np.concatenate([found[~is_common], found[is_common]])
            columns.append(found[:len(found) - -(-len(found) * percent // 100) + 1])
            keys.append(key)
            sizes.append(len(found))
            if len(keys) == 500:
                yield rows()
        if keys:
            yield rows()

    return docs.select(F.col(text).alias("text")).mapInArrow(
        incidence, "shingle bigint, set_key bigint, size bigint")


def _plausible(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose counted overlap can still reach what their sizes demand."""
    rest = F.greatest(_needed(F.col("size_a"), percent), _needed(F.col("size_b"), percent)) - 1
    least = F.ceil((F.col("size_a") + F.col("size_b")) * percent / F.lit(100 + percent))
    return pairs.where(F.col("overlap") + rest >= least)


def _fits(a: str, b: str, percent: int) -> Column:
    """Sizes close enough for the threshold."""
    return ((F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent))


def class_texts(keys: DataFrame, classes: DataFrame, docs: DataFrame, doc_id: str,
                text: str) -> DataFrame:
    """One text for each of the ``keys`` (``set_key``), as (``set_key``, ``text``)."""
    chosen = staged(classes.join(keys.distinct(), "set_key").groupBy("set_key")
                    .agg(F.min(F.struct("doc_id", "copy")).alias("row"))
                    .select("set_key", F.col("row.doc_id").alias("id"), "row.copy"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    own = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("copy"))
    return staged(rows.join(small_side(chosen, 3 * chosen.count()), own).select("set_key", "text"))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """Sizes of all pairwise intersections, summed over blocks of n-gram columns."""
    both = np.concatenate([*left, *right])
    values, counts = np.unique(both, return_counts=True)
    shared = values[counts > 1]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), columns):
        block = shared[start:start + columns]

        def dense(sets: list[np.ndarray]) -> np.ndarray:
            out = np.zeros((len(sets), len(block)), np.float32)
            for row, values in zip(out, sets, strict=True):
                values = values[np.searchsorted(values, block[0]):
                                np.searchsorted(values, block[-1], "right")]
                at = np.searchsorted(block, values)
                row[at[block[at] == values]] = 1
            return out

        total += dense(left) @ dense(right).T
    return total


def crowd_links(crowds: DataFrame, texts: DataFrame, n: int, percent: int,
                side: int = 1000) -> DataFrame:
    """Ties (a, b) that connect what is linked within each crowd of near copies.

    ``crowds`` has (``shingle``, ``set_key``).  A crowd is dealt into parts of about
    ``side`` documents, and every two parts meet in a task of their own, so no task holds
    a whole crowd.  Each returns at most one tie per document.
    """
    parts = (crowds.join(crowds.groupBy("shingle").agg(
        F.ceil(F.count("*") / side).cast("int").alias("parts")), "shingle")
        .withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("shingle", "set_key", "part", F.least("part", "other").alias("i"),
                F.greatest("part", "other").alias("j")))

    def multiply(block: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(t, n) for t in block["text"]]
        keys, part = block["set_key"].to_numpy(), block["part"].to_numpy()
        rows = np.flatnonzero(part == block["i"].iloc[0])
        columns = np.flatnonzero(part == block["j"].iloc[0])
        sizes = np.array([len(s) for s in sets])
        both = _overlaps([sets[r] for r in rows], [sets[c] for c in columns]).astype(np.int64)
        linked = 100 * both >= percent * (sizes[rows][:, None] + sizes[columns] - both)
        label, before = np.arange(len(sets)), None
        while before is None or (label != before).any():
            before = label.copy()
            ties = np.where(linked, label[columns], len(sets))
            label[rows] = np.minimum(label[rows], ties.min(axis=1, initial=len(sets)))
            ties = np.where(linked, label[rows][:, None], len(sets))
            label[columns] = np.minimum(label[columns], ties.min(axis=0, initial=len(sets)))
        tied = label != np.arange(len(sets))
        return pd.DataFrame({"a": keys[label[tied]], "b": keys[tied]})

    return (parts.join(texts, "set_key").groupBy("shingle", "i", "j")
            .applyInPandas(multiply, "a bigint, b bigint"))


def verified_links(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The ``pairs`` of set keys (a, b) whose full sets meet the threshold."""
    # ``texts`` is joined as it is, so that all its joins read one shuffle.
    sides = (pairs.select(F.col("a").alias("set_key"), "b").join(texts, "set_key")
             .select(F.col("set_key").alias("a"), F.col("b").alias("set_key"),
                     F.col("text").alias("text_a"))
             .join(texts, "set_key")
             .select("a", F.col("set_key").alias("b"), "text_a", F.col("text").alias("text_b")))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=512)(lambda t: shingle_set(t, n))
        for batch in batches:
            keep = []
            for one, two in zip(_texts(batch, "text_a"), _texts(batch, "text_b"), strict=True):
                x, y = known(one), known(two)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return sides.mapInArrow(check, "a bigint, b bigint")


def jaccard_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                       percent: int = 75, common_share: float = 0.0001,
                       crowd: int = 24) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``n``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100; ``component_id`` is the smallest id reachable by
    links, the document itself included.  A text shorter than ``n`` words is one shingle.
    Null, empty and blank texts link with nothing.  Repeated rows are each returned, in
    the same component.  A row with a null id takes part in links but is never a
    component's name; its ``component_id`` is null when no other row has an id.

    ``common_share`` and ``crowd`` (how many documents a column needs to be multiplied in
    dense blocks) change the work, not the result.
    """
    classes = staged(shingle_classes(docs, doc_id, text, n))
    common = common_shingles(classes, common_share)
    incidence = rare_shingles(docs, text, n, percent, common)
    columns = staged(incidence.withColumn("width", F.count("*").over(Window.partitionBy("shingle")))
                     .where("width > 1").select("shingle", "set_key", "size").distinct())

    # Up to three of the widest columns of each document name the crowds it belongs to.
    wide = columns.groupBy("shingle").agg(F.count("*").alias("width")).where(F.col("width") >= crowd)
    ranked = columns.join(wide, "shingle").withColumn("place", F.row_number().over(
        Window.partitionBy("set_key").orderBy(F.desc("width"), "shingle")))
    crowds = staged(ranked.where("place <= 3").select("shingle", "set_key"))

    rows = columns.join(crowds.groupBy("set_key").agg(F.collect_list("shingle").alias("crowds")),
                        "set_key", "left")
    one = rows.select("shingle", *[F.col(c).alias(f"{k}_a") for c, k in
                                   (("set_key", "key"), ("size", "size"), ("crowds", "crowds"))])
    two = rows.select("shingle", *[F.col(c).alias(f"{k}_b") for c, k in
                                   (("set_key", "key"), ("size", "size"), ("crowds", "crowds"))])
    product = (one.join(two, "shingle").where("key_a < key_b")
               .where(_fits("size_a", "size_b", percent))
               .where(~F.coalesce(F.arrays_overlap("crowds_a", "crowds_b"), F.lit(False)))
               .groupBy(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
               .agg(F.count("*").alias("overlap"), F.first("size_a").alias("size_a"),
                    F.first("size_b").alias("size_b")))
    pairs = staged(_plausible(product, percent).select("a", "b"))

    keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).unionByName(
        crowds.select("set_key"))
    texts = class_texts(keys, classes, docs, doc_id, text)
    links = staged(verified_links(pairs, texts, n, percent)
                   .unionByName(crowd_links(crowds, texts, n, percent)))
    found = connected_components(links).withColumnRenamed("node", "set_key")

    rooted = (classes.where("size > 0").groupBy("set_key").agg(F.min("doc_id").alias("smallest"))
              .join(found, "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    names = rooted.groupBy("component").agg(F.min("smallest").alias("component_id"))
    keyed = rooted.join(names, "component").select("set_key", "component_id")
    return (classes.join(keyed, "set_key", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
