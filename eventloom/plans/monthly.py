"""Monthly page-path counts, published once as snapshots that later runs can't change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import utc_date
from eventloom.operators.events import slice_events
from eventloom.operators.paths import page_edges, page_paths
from eventloom.schemas import DEFAULT_VOCABULARY, Vocabulary
from eventloom.sources import write_snapshot


def months_of(events: DataFrame) -> list[dt.date]:
    """The first days of all months (UTC) with events, in order."""
    month = F.trunc(utc_date(F.col("createdate")), "month")
    return sorted(r[0] for r in events.select(month).distinct().collect())


def publish_month(events: DataFrame, month: dt.date, target: str,
                  vocab: Vocabulary = DEFAULT_VOCABULARY) -> None:
    """Write the page paths of one month under ``target``, reading only that month's events.

    Fails if the month has a snapshot already, and leaves that snapshot as it was.
    """
    following = (month + dt.timedelta(days=31)).replace(day=1)
    some = slice_events(events, start=f"{month}", end=f"{following}", closed="left")
    write_snapshot(page_paths(page_edges(some, vocab)), f"{target}/month={month}")


def published_months(spark: SparkSession, target: str) -> DataFrame:
    """All snapshots: total per (month, source, destination)."""
    return (spark.read.schema("source string, destination string, total bigint, month date")
            .parquet(target).select("month", "source", "destination", "total"))
