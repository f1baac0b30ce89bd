"""Browsing visits: per-session summaries and common three-page journeys.

A visit is one (tenant, sessionId) of the pages application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import java_trim
from eventloom.schemas import DEFAULT_VOCABULARY, Vocabulary

VISIT_KEYS = ["analyticskey", "session_id"]


def visit_events(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Page events with a tenant and a session: (tenant, session_id, createdate, url)."""
    ctx = F.col("context")
    return events.where((F.col("applicationid") == vocab.pages_app)
                        & F.col("analyticskey").isNotNull()
                        & F.coalesce(F.map_contains_key(ctx, vocab.session_key), F.lit(False))
                        ).select("analyticskey", ctx[vocab.session_key].alias("session_id"),
                                 "createdate", java_trim(ctx[vocab.url_key]).alias("url"))


def page_visits(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """views, first and last time, entry and exit page of each visit.

    Entry is the earliest row with a URL (ties to the smaller URL), exit the latest
    (ties to the greater); both come from one min/max over (time, url) structs.
    """
    ve = visit_events(events, vocab)
    stamped = F.when(F.col("url").isNotNull(), F.struct("createdate", "url"))
    return ve.groupBy(*VISIT_KEYS).agg(
        F.count(F.lit(1)).alias("views"),
        F.min("createdate").alias("first_at"),
        F.max("createdate").alias("last_at"),
        F.min(stamped).alias("_entry"),
        F.max(stamped).alias("_exit"),
    ).select(*VISIT_KEYS, "views", "first_at", "last_at", F.col("_entry.url").alias("entry_url"),
             F.col("_exit.url").alias("exit_url"))


def chunked(df: DataFrame, time: str) -> DataFrame:
    """Tag each row with the hour of ``time`` it falls in (rows without a time come first).

    Grouping by visit and hour spreads one very large visit over many tasks.  The hour
    depends on the row alone, so every branch of a plan sees the same chunks.
    """
    hour = F.floor(F.unix_seconds(time) / 3600)
    return df.withColumn("_chunk", F.coalesce(hour, F.lit(-(1 << 62))))


def page_triples(ve: DataFrame) -> DataFrame:
    """Every run of three consecutive pages in a visit, ordered by (time, url).

    Rows are cut into time-ordered chunks (see ``chunked``); runs inside a chunk
    come from ``lead`` over the chunk.  Runs that cross chunks only involve the
    first two and last two rows of each chunk, so those boundary rows, with their
    position in the chunk, are ordered per visit and a run is kept when each step
    is to the next row of the same chunk or from a chunk's last row to the next
    chunk's first row.
    """
    order = ["createdate", "url"]
    c = chunked(ve, "createdate")
    in_chunk = Window.partitionBy(*VISIT_KEYS, "_chunk").orderBy(*order)
    pos = (c.withColumn("_i", F.row_number().over(in_chunk))
           .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*VISIT_KEYS, "_chunk"))))
    inner = pos.select(F.col("url").alias("first_page"),
                       F.lead("url", 1).over(in_chunk).alias("second_page"),
                       F.lead("url", 2).over(in_chunk).alias("third_page"))
    edge = pos.where((F.col("_i") <= 2) | (F.col("_i") > F.col("_n") - 2))
    seq = Window.partitionBy(*VISIT_KEYS).orderBy("_chunk", "_i")

    def step(k: int):
        nxt_chunk, nxt_i = F.lead("_chunk", k).over(seq), F.lead("_i", k).over(seq)
        cur_chunk, cur_i = F.lead("_chunk", k - 1).over(seq), F.lead("_i", k - 1).over(seq)
        cur_n = F.lead("_n", k - 1).over(seq)
        same = (nxt_chunk == cur_chunk) & (nxt_i == cur_i + 1)
        across = (nxt_chunk > cur_chunk) & (cur_i == cur_n) & (nxt_i == 1)
        return same | across, nxt_chunk != cur_chunk

    ok1, cross1 = step(1)
    ok2, cross2 = step(2)
    crossing = edge.select(
        F.col("url").alias("first_page"), F.lead("url", 1).over(seq).alias("second_page"),
        F.lead("url", 2).over(seq).alias("third_page"),
        (F.coalesce(ok1 & ok2, F.lit(False)) & F.coalesce(cross1 | cross2, F.lit(False)))
        .alias("_keep")).where("_keep").drop("_keep")
    return (inner.where(F.col("third_page").isNotNull()).unionByName(crossing))


def top_page_journeys(events: DataFrame, top: int = 20,
                      vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The ``top`` most common runs of three consecutive pages within a visit."""
    ve = visit_events(events, vocab).where(F.col("url").isNotNull())
    counts = (page_triples(ve).groupBy("first_page", "second_page", "third_page")
              .agg(F.count(F.lit(1)).alias("journeys")))
    ranked = counts.orderBy(F.desc("journeys"), "first_page", "second_page", "third_page").limit(top)
    w_rank = Window.orderBy(F.desc("journeys"), "first_page", "second_page", "third_page")
    return ranked.select(F.row_number().over(w_rank).cast("int").alias("rank"), "first_page",
                         "second_page", "third_page", "journeys")
