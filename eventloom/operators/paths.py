"""Page navigation: one edge per page event, counted into a weighted directed graph.

An edge runs from the event's referrer to its URL, both trimmed of every
character up to U+0020 and otherwise unchanged, so case, query strings,
fragments, empty strings and self-loops all stay.  Edges ignore application,
event type, tenant and time; callers narrow the events first when they want to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions import java_trim, url_host, utc_date
from eventloom.schemas import DEFAULT_VOCABULARY, Vocabulary


def page_edges(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY,
               with_tenant_day: bool = False) -> DataFrame:
    """(source, destination) per event that has both a referrer and a URL."""
    ctx, ep = F.col("context"), F.col("eventproperties")
    has_both = (F.map_contains_key(ctx, vocab.url_key)
                & F.map_contains_key(ep, vocab.referrer_key))
    cols = [java_trim(ep[vocab.referrer_key]).alias("source"),
            java_trim(ctx[vocab.url_key]).alias("destination")]
    if with_tenant_day:
        cols = ["analyticskey", utc_date(F.col("createdate")).alias("date")] + cols
    return events.where(F.coalesce(has_both, F.lit(False))).select(*cols)


def page_paths(edges: DataFrame) -> DataFrame:
    """total: number of edges per (source, destination); events, not users.

    The result is keyed, not ordered.
    """
    return edges.groupBy("source", "destination").agg(F.count(F.lit(1)).alias("total"))


def destination_total(paths: DataFrame, url: str) -> DataFrame:
    """One row: total arrivals at ``url``; 0 for a page nobody reached."""
    return (paths.where(F.col("destination") == F.lit(url))
            .agg(F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total")))


def destination_sources(paths: DataFrame, url: str) -> DataFrame:
    """The pages arrivals at ``url`` came from, with their counts."""
    return paths.where(F.col("destination") == F.lit(url)).select("source", "total")


def page_paths_by_tenant_day(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Edge counts per (tenant, day, source, destination); tenantless events are skipped."""
    edges = page_edges(events, vocab, with_tenant_day=True).where(
        F.col("analyticskey").isNotNull())
    return (edges.groupBy("analyticskey", "date", "source", "destination")
            .agg(F.count(F.lit(1)).alias("total")))


def next_page_probabilities(paths: DataFrame) -> DataFrame:
    """share: each edge's total over all totals leaving the same source.

    The out-totals are a partial aggregate joined back rather than a window, so a
    page linking to very many others is summed map-side first.
    """
    out = paths.groupBy("source").agg(F.sum("total").alias("_out"))
    return (paths.join(out, "source")
            .select("source", "destination", "total", (F.col("total") / F.col("_out")).alias("share")))


def entry_pages(edges: DataFrame) -> DataFrame:
    """entries: arrivals at each page from outside its site (or from nowhere).

    An edge is an entry when its source is empty, is not a URL, or has another
    host than the destination (hosts compared case-insensitively).
    """
    src = F.col("source")
    entry = ((src == "") | ~src.contains("://")
             | (url_host(src) != url_host(F.col("destination"))))
    return (edges.where(entry).groupBy("destination")
            .agg(F.count(F.lit(1)).alias("entries")))


def approx_top_destinations(edges: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most visited pages by arrivals.

    Arrivals are counted with a partial aggregate per page (so the shuffle carries
    one row per page and partition, not per event) and the top rows are taken with
    a per-partition top-k; the counts are exact, which the approximate answer allows.
    """
    counts = edges.groupBy("destination").agg(F.count(F.lit(1)).alias("arrivals"))
    return counts.orderBy(F.desc("arrivals"), F.asc("destination")).limit(top)
