"""Windowed streaming counts: tumbling and sliding event-time windows, and activity sessions.

Every row counts however late it arrives, so there is no watermark.  Spark's streaming state
holds the counts and sessions, and ``totals`` stores their changes.  The result equals one
batch computation over every row read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventloom.operators import events as ev
from eventloom.schemas import DEFAULT_VOCABULARY, Vocabulary


def tenant_event_counts(events: DataFrame, width: str = "5 minutes") -> DataFrame:
    """events per (tenant, application, window start) for epoch-aligned tumbling windows."""
    return (events.groupBy("analyticskey", "applicationid",
                           F.window("createdate", width).start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events")))


def form_view_slots(events: DataFrame, slide: str = "5 minutes",
                    vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """FORM_VIEW counts per (tenant, form, slot start) for slots as wide as windows slide."""
    fe = ev.form_events(events, vocab).where(F.col("eventid") == vocab.form_view)
    return (fe.groupBy("analyticskey", "formid", F.window("createdate", slide).start.alias("slot"))
            .agg(F.count(F.lit(1)).alias("views")))


def form_view_windows(slots: DataFrame, width: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """views per (tenant, form, window start) for sliding windows, from the counts per slot.

    Only these counts are copied into each window they belong to.  ``width`` is a multiple
    of ``slide``.
    """
    return (slots.groupBy("analyticskey", "formid",
                          F.window("slot", width, slide).start.alias("window_start"))
            .agg(F.sum("views").alias("views")))


def merge_intervals(intervals: DataFrame, keys, gap: Column) -> DataFrame:
    """Merge (start, last, views) intervals of each key that lie closer than ``gap``.

    An interval opens a new session when it starts ``gap`` or more after the latest
    end of every interval before it (gaps and islands).  Applied to single events
    this is session windowing; applied to sessions of separate batches it merges
    them exactly as windowing all their events would.
    """
    order = Window.partitionBy(*keys).orderBy("start", "last")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.max("last").over(before)
    flagged = intervals.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("start") >= prev_end + gap), 1).otherwise(0))
    numbered = flagged.withColumn("_sid", F.sum("_new").over(upto))
    return (numbered.groupBy(*keys, "_sid")
            .agg(F.min("start").alias("start"), F.max("last").alias("last"),
                 F.sum("views").alias("views")).drop("_sid"))


VISIT_KEYS = ["analyticskey", "session_id"]


def visit_intervals(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    ctx = F.col("context")
    rows = events.where((F.col("applicationid") == vocab.pages_app)
                        & F.col("analyticskey").isNotNull()
                        & F.coalesce(F.map_contains_key(ctx, vocab.session_key), F.lit(False)))
    return rows.select("analyticskey", ctx[vocab.session_key].alias("session_id"),
                       F.col("createdate").alias("start"), F.col("createdate").alias("last"),
                       F.lit(1).cast("bigint").alias("views"))


def session_windows(intervals: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions of each visit from (start, last, views) intervals.

    Intervals are first merged inside time-ordered chunks of the visit (so one
    huge visit is spread over many tasks), then the few per-chunk sessions are
    merged per visit; merging is exact whatever the grouping.
    """
    from eventloom.operators.visits import chunked

    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    local = merge_intervals(chunked(intervals, "start"), VISIT_KEYS + ["_chunk"], gap)
    return merge_intervals(local.drop("_chunk"), VISIT_KEYS, gap)


def session_report(sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    return sessions.select(*VISIT_KEYS, F.col("start").alias("window_start"),
                           (F.col("last") + gap).alias("window_end"), "views")


def _joined(start: np.ndarray, last: np.ndarray, views: np.ndarray, gap: int,
            visit: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Merge intervals closer than ``gap``, sorted by start and not across ``visit`` numbers.

    Several visits at once need intervals that don't contain one another, such as events.
    """
    end = np.maximum.accumulate(last) if visit is None else last
    begins = np.ones(len(start), bool)
    begins[1:] = start[1:] >= end[:-1] + gap
    if visit is not None:
        begins[1:] |= visit[1:] != visit[:-1]
    first = np.flatnonzero(begins)
    return first, start[first], np.maximum.reduceat(last, first), np.add.reduceat(views, first)


_SPANS = "starts array<bigint>, lasts array<bigint>, views array<bigint>"


def streaming_sessions(events: DataFrame, gap_minutes: int = 30,
                       vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The sessions of each visit in a stream, as lists of times in microseconds.

    Spark's state keeps the sessions of every visit; new events open, extend or join them.
    Events of a visit are merged before they are shuffled, so one very active visit sends
    few rows to the task that holds its state.
    """
    gap = gap_minutes * 60_000_000

    def premerge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                visit = batch.groupby(VISIT_KEYS, dropna=False).ngroup().to_numpy()
                order = np.lexsort((batch["at"], visit))
                at = batch["at"].to_numpy()[order]
                first, start, last, views = _joined(at, at, np.ones(len(at), np.int64), gap, visit[order])
                yield batch.iloc[order[first]][VISIT_KEYS].assign(start=start, last=last, views=views)

    def extend(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spans = [np.array(s, np.int64) for s in (state.get if state.exists else ((), (), ()))]
        for part in parts:
            spans = [np.concatenate([old, part[c]]) for old, c in
                     zip(spans, ("start", "last", "views"), strict=True)]
            order = np.lexsort((spans[1], spans[0]))
            spans = _joined(*(s[order] for s in spans), gap)[1:]
        found = tuple(s.tolist() for s in spans)
        state.update(found)
        yield pd.DataFrame([[*key, *found]], columns=[*VISIT_KEYS, "starts", "lasts", "views"])

    keys = "analyticskey string, session_id string"
    return (visit_intervals(events, vocab).select(*VISIT_KEYS, F.unix_micros("start").alias("at"))
            .mapInPandas(premerge, f"{keys}, start bigint, last bigint, views bigint")
            .groupBy(*VISIT_KEYS)
            .applyInPandasWithState(extend, f"{keys}, {_SPANS}", _SPANS, "update", GroupStateTimeout.NoTimeout))


def listed_sessions(visits: DataFrame) -> DataFrame:
    """One row per session from the lists that ``streaming_sessions`` keeps."""
    spans = F.explode(F.arrays_zip("starts", "lasts", "views")).alias("s")
    return visits.select(*VISIT_KEYS, spans).select(
        *VISIT_KEYS, F.timestamp_micros("s.starts").alias("start"),
        F.timestamp_micros("s.lasts").alias("last"), "s.views")
