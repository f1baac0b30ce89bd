"""Where stored daily reports disagree with the event log, before they are replaced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.operators import events as ev
from eventloom.operators import fields, forms, workflow
from eventloom.schemas import DAILY_REPORTS, DEFAULT_VOCABULARY, REPORTS, Report, Vocabulary
from eventloom.sources import write_snapshot


def recomputed_reports(events: DataFrame, today, vocab: Vocabulary = DEFAULT_VOCABULARY) -> dict[str, DataFrame]:
    """The four daily reports over the whole log, without any stored row."""
    fe, we = ev.form_events(events, vocab), ev.workflow_events(events, vocab)
    return {"form_daily": forms.form_daily(fe, None, today, vocab=vocab),
            "field_daily": fields.field_daily(fe, None, vocab),
            "process_daily": workflow.process_daily(we, vocab),
            "task_daily": workflow.task_daily(we, vocab)}


def compare_report(stored: DataFrame, fresh: DataFrame, report: Report, tolerance: float = 1e-9) -> DataFrame:
    """Each key of either side with both rows' measures, ``stored`` and ``log``, and an ``outcome``.

    Outcomes are 'only_stored', 'only_log', 'equal' and 'different'.  Keys match with nulls
    equal to each other.  A null measure differs from any number; doubles are equal within
    the relative ``tolerance``.  One aggregate over both sides takes the place of an outer join.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        measures = F.struct(*report.measures)
        return rows.select(*report.keys, *[(measures if s == name else F.lit(None).cast(
            rows.select(measures.alias("m")).schema["m"].dataType)).alias(s) for s in ("stored", "log")])

    def same(name: str) -> Column:
        a, b = F.col("stored")[name], F.col("log")[name]
        if report.schema[name].dataType.typeName() != "double":
            return a.eqNullSafe(b)
        near = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))

    both = side(stored, "stored").unionByName(side(fresh.select(*report.columns), "log"))
    equal = reduce(Column.__and__, map(same, report.measures))
    return (both.groupBy(*report.keys).agg(*[F.first(s, True).alias(s) for s in ("stored", "log")])
            .withColumn("outcome", F.when(F.col("log").isNull(), "only_stored")
                        .when(F.col("stored").isNull(), "only_log").when(equal, "equal")
                        .otherwise("different")))


def reconcile_reports(events: DataFrame, stored: dict[str, DataFrame], today, target: str,
                      vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Keys per report and date by outcome; every differing key is stored under ``target``.

    ``target``/<report> gets the keys that are not equal, with both sides' measures, and must
    not exist yet.  The stored reports are only read.
    """
    fresh, counts = recomputed_reports(events, today, vocab), []
    for name in DAILY_REPORTS:
        compared = compare_report(stored[name], fresh[name], REPORTS[name])
        # Written whole, so that the counts and the differences come from one computation.
        write_snapshot(compared, f"{target}/_compared/{name}")
        compared = events.sparkSession.read.schema(compared.schema).parquet(f"{target}/_compared/{name}")
        write_snapshot(compared.where("outcome != 'equal'"), f"{target}/{name}")
        counts.append(compared.groupBy(F.lit(name).alias("report"), "date").agg(
            *[F.count_if(F.col("outcome") == o).alias(o)
              for o in ("only_stored", "only_log", "equal", "different")]))
    return reduce(DataFrame.unionByName, counts)
