"""Near-duplicate embeddings: random-hyperplane signs, exact cosines and components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.staging import staged
from eventloom.llm.vectors import unit_rows, usable
from eventloom.operators.graph import connected_components


def table_plan(rows: int, cosine: float, recall: float, bucket: int = 500) -> tuple[int, int]:
    """(signs per table, tables) so that a pair at the threshold meets in some table.

    Signs grow with the logarithm of the rows, so that a bucket of unrelated vectors
    keeps about ``bucket`` rows; tables make up for what more signs lose.
    """
    bits = max(4, round(math.log2(max(rows, 1) / bucket)) if rows > bucket else 4)
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same))


def near_duplicate_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           cosine: float = 0.9, recall: float = 0.999, side: int = 1000) -> DataFrame:
    """Per row of ``table``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine is at least ``cosine``; a pair right at the
    threshold is found with probability ``recall``, closer ones more surely.  Equal vectors
    are compared once and count as often as they occur.  A bucket is dealt into parts of
    about ``side`` vectors and every two parts are compared in a task of their own, which
    returns counts and ties per vector, never the pairs.  Vectors that are null, zero or
    not finite, or of different lengths, do not link.  Repeated ids are rows of their own.
    """
    known = usable(table, vec_id, embedding)
    distinct = staged(known.groupBy("embedding").agg(F.min("vec_id").alias("key"),
                                                     F.count("*").alias("copies")))
    bits, tables = table_plan(distinct.count(), cosine, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                planes = np.random.default_rng(size).standard_normal((size, tables * bits))
                above = unit_rows(part["embedding"]) @ planes > 0
                codes = above.reshape(-1, tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
                # The length keeps vectors that cannot be compared out of each other's buckets.
                codes += size << bits
                yield part.assign(codes=list(codes))

    kind = distinct.schema["embedding"].dataType.simpleString()
    signed = staged(distinct.mapInPandas(
        sign, f"embedding {kind}, key bigint, copies bigint, codes array<bigint>"))
    placed = signed.select("key", F.posexplode("codes").alias("place", "code"))
    sizes = placed.groupBy("place", "code").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / side).cast("int")
    dealt = (signed.select("*", F.posexplode("codes").alias("place", "code"))
             .join(staged(sizes.withColumn("parts", parts)), ["place", "code"])
             .withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("key", "copies", "embedding", "codes", "place", "code", "part",
                     F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        unit, place = unit_rows(block["embedding"]), int(block["place"].iloc[0])
        codes = np.array(block["codes"].tolist(), np.int64)[:, :place]
        part, copies = block["part"].to_numpy(), block["copies"].to_numpy()
        rows = np.flatnonzero(part == block["i"].iloc[0])
        columns = np.flatnonzero(part == block["j"].iloc[0])
        a, b = np.nonzero(unit[rows] @ unit[columns].T >= cosine)
        a, b = rows[a], columns[b]
        # A pair counts in the first table where it meets, and once if a part meets itself.
        new = (a < b) if block["i"].iloc[0] == block["j"].iloc[0] else np.ones(len(a), bool)
        new[new] = ~(codes[a[new]] == codes[b[new]]).any(axis=1)
        a, b = a[new], b[new]
        links = (np.bincount(a, copies[b], len(block)) + np.bincount(b, copies[a], len(block)))
        label, before = np.arange(len(block)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, label[b])
            np.minimum.at(label, b, label[a])
        keys, linked = block["key"].to_numpy(), links > 0
        return pd.DataFrame({"key": keys[linked], "links": links[linked].astype(np.int64),
                             "tie": keys[label[linked]]})

    found = staged(dealt.groupBy("place", "code", "i", "j")
                   .applyInPandas(compare, "key bigint, links bigint, tie bigint"))
    components = connected_components(found, "key", "tie").withColumnRenamed("node", "key")
    each = (distinct.join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
            .join(components, "key", "left")
            .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                    F.coalesce("component", "key").alias("component")))
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    return (rows.join(staged(each), "embedding", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
