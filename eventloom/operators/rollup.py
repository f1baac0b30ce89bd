"""Folding deltas into stored rollups, and expiring old report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions import as_date
from eventloom.schemas import Report

_REDUCERS = {"sum": F.sum, "max": F.max, "min": F.min}


def merge_rollup(prior: DataFrame, deltas: DataFrame, report: Report,
                 reducers: dict[str, str] | None = None) -> DataFrame:
    """Stored totals plus deltas: one row per key of either, each measure folded by its
    reducer ('sum' or 'max').  A missing row or a null measure counts as 0.

    Adding the same deltas twice counts them twice; rerun-safe refreshes recompute
    from the log instead.  Keys compare null-safely (a null name is its own key).
    """
    reducers = reducers or report.reducers
    cols = report.columns

    def zeroed(df: DataFrame) -> DataFrame:
        return df.select(*[F.coalesce(F.col(c), F.lit(0).cast(report.schema[c].dataType)).alias(c)
                           if c in report.measures else F.col(c) for c in cols])

    union = zeroed(prior.select(*cols)).unionByName(zeroed(deltas.select(*cols)))
    aggs = [_REDUCERS[reducers[m]](m).cast(report.schema[m].dataType).alias(m)
            for m in report.measures]
    return union.groupBy(*report.keys).agg(*aggs).select(*cols)


def apply_retention(report_rows: DataFrame, as_of, days: int = 90,
                    date_column: str = "date") -> DataFrame:
    """Rows whose date is after ``as_of`` minus ``days``; older rows expire."""
    return report_rows.where(F.col(date_column) > F.date_sub(as_date(as_of), days))
