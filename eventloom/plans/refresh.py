"""Rerun-safe batch refreshes from the event log onto stored report tables.

A refresh recomputes report rows from the log instead of adding deltas, so
running it twice, or over overlapping ranges, gives the same table.  Dated
reports are upserted by key (only the dates holding a recomputed key are
rewritten); the undated definitions table is materialized and overwritten, and
page paths are rebuilt whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import events as ev
from eventloom.operators import fields, forms, paths, workflow
from eventloom.operators.rollup import apply_retention
from eventloom.schemas import (
    DAILY_REPORTS,
    DEFAULT_VOCABULARY,
    DEFINITIONS,
    FIELD_DAILY,
    FORM_DAILY,
    PAGE_PATHS,
    PROCESS_DAILY,
    REPORTS,
    TASK_DAILY,
    Vocabulary,
)
from eventloom.sources import read_report, replace_rows, upsert_report, write_partitioned
from eventloom.sources.sinks import emptied_dates, finish_write, materialize, replace_groups
from eventloom.session import path_exists

FORM_SCOPE = ["analyticskey", "formid"]


def table_path(root: str, report: str) -> str:
    return f"{root.rstrip('/')}/{report}"


def touched_forms(events: DataFrame, start=None, end=None,
                  vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """(tenant, form) pairs with form events in the range; what a refresh must recompute."""
    fe = ev.form_events(ev.slice_events(events, vocab.forms_app, start, end), vocab)
    return fe.select(*FORM_SCOPE).distinct()


def _scoped_form_events(events: DataFrame, start, end, vocab) -> DataFrame:
    fe = ev.form_events(events, vocab)
    if start is None and end is None:
        return fe
    return fe.join(touched_forms(events, start, end, vocab), FORM_SCOPE, "left_semi")


def form_reports(activity: DataFrame, sessions: DataFrame, blurs: DataFrame,
                 as_of) -> tuple[DataFrame, DataFrame]:
    """(form_daily, field_daily) of all time from the three aggregates they share."""
    conversions = (activity.groupBy(*forms.FORM_KEYS).agg(F.sum("converted").alias("converted"))
                   .where(F.col("converted") > 0))
    return (forms.form_daily_from_parts(activity, sessions, None, as_of),
            fields.field_daily_from_parts(fields.interactions_from_blurs(blurs), conversions))


def stored_base(spark: SparkSession, target_root: str, name: str,
                initial: DataFrame | None = None) -> DataFrame:
    """The rows a table held before its first refresh, kept apart from refreshed rows.

    Without this copy a later refresh could not tell a row that was stored at the start,
    which stays, from one that an earlier refresh computed and new events took back.
    """
    path = table_path(target_root, f"_base/{name}")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        target = table_path(target_root, name)
        rows = (initial if initial is not None and not path_exists(spark, target)
                else read_report(spark, target, name))
        seed_table(rows, path, name)
    return read_report(spark, path, name)


def _as_of_path(target_root: str) -> str:
    return f"{target_root.rstrip('/')}/_form_as_of"


def last_as_of(spark: SparkSession, target_root: str) -> str | None:
    """The drop-off day of the last forms refresh under ``target_root``, if any."""
    path = _as_of_path(target_root)
    if not path_exists(spark, path):
        return None
    row = spark.read.schema("as_of string").json(path).first()
    return None if row is None else row["as_of"]


def record_as_of(spark: SparkSession, target_root: str, as_of) -> None:
    spark.createDataFrame([(str(as_of),)], "as_of string").write.mode("overwrite").json(
        _as_of_path(target_root))


def newest_event_day(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY):
    """UTC day of the newest form event, the default drop-off day."""
    return ev.form_events(events, vocab).agg(F.max("date")).first()[0]


def refresh_forms(events: DataFrame, target_root: str, today, start=None, end=None,
                  vocab: Vocabulary = DEFAULT_VOCABULARY,
                  initial: dict[str, DataFrame] | None = None) -> None:
    """Replace the rows of recomputed forms in form_daily and field_daily under ``target_root``.

    Repeated refreshes of a growing log equal one refresh at its end: rows that an earlier
    refresh computed go when newer events take them back, such as the drop-off of a user
    who returned.  Rows stored before the first refresh stay where the log has no such key.

    With ``start`` or ``end`` only the forms with events in that range are
    recomputed.  Drop-offs measure absence up to ``today``, so when ``today``
    differs from the previous refresh's every form is recomputed.  ``initial``
    gives the stored tables to start from where a target table does not exist yet.
    """
    spark = events.sparkSession
    if (start is not None or end is not None) and last_as_of(spark, target_root) != str(today):
        start = end = None
    initial = initial or {}
    fe = _scoped_form_events(events, start, end, vocab)
    activity = materialize(forms.daily_activity(fe, None, vocab))
    form_rows, field_rows = form_reports(
        activity, materialize(forms.session_partials(fe, None, vocab)),
        materialize(fields.blur_partials(fe, None, vocab)), today)
    groups = activity.select(*FORM_SCOPE).distinct()
    for rows, report, name in ((form_rows, FORM_DAILY, "form_daily"),
                               (field_rows, FIELD_DAILY, "field_daily")):
        base = stored_base(spark, target_root, name, initial.get(name))
        replace_groups(rows, table_path(target_root, name), report, FORM_SCOPE, groups, base,
                       initial=base)
    record_as_of(spark, target_root, today)


def refresh_workflow(events: DataFrame, target_root: str, start=None, end=None,
                     vocab: Vocabulary = DEFAULT_VOCABULARY,
                     initial: dict[str, DataFrame] | None = None) -> None:
    """Upsert process and task rows of the written dates the range touches, and
    fold the range's definition changes into the stored definition state."""
    we = ev.workflow_events(events, vocab)
    changed = we
    if start is not None or end is not None:
        changed = ev.workflow_events(ev.slice_events(events, vocab.workflow_app, start, end), vocab)
        dates = changed.where(F.col("date").isNotNull()).select("analyticskey", "date").distinct()
        we = we.join(dates, ["analyticskey", "date"], "left_semi")
    initial = initial or {}
    upsert_report(materialize(workflow.process_daily(we, vocab)), table_path(target_root, "process_daily"),
                  PROCESS_DAILY, initial.get("process_daily"))
    upsert_report(materialize(workflow.task_daily(we, vocab)), table_path(target_root, "task_daily"),
                  TASK_DAILY, initial.get("task_daily"))
    refresh_definitions(workflow.definition_changes(changed, vocab), table_path(target_root, "definitions"),
                        vocab, initial.get("definitions"))


def refresh_definitions(changes: DataFrame, target: str,
                        vocab: Vocabulary = DEFAULT_VOCABULARY,
                        initial: DataFrame | None = None) -> None:
    """Latest change per definition over the stored state.

    The stored state is the target table, or ``initial`` before it exists.
    """
    spark = changes.sparkSession
    finish_write(spark, target, DEFINITIONS)
    prior = initial
    if path_exists(spark, target) or initial is None:
        prior = read_report(spark, target, DEFINITIONS)
    replace_rows(workflow.definition_state(changes, prior, vocab), target, DEFINITIONS)


def refresh_page_paths(events: DataFrame, target: str,
                       vocab: Vocabulary = DEFAULT_VOCABULARY) -> None:
    """Rebuild the navigation table from the whole log; a rerun overwrites it again."""
    rows = paths.page_paths(paths.page_edges(events, vocab))
    replace_rows(rows, target, PAGE_PATHS)


def refresh_reports(events: DataFrame, target_root: str, domain: str, start=None, end=None,
                    as_of=None, vocab: Vocabulary = DEFAULT_VOCABULARY,
                    initial: dict[str, DataFrame] | None = None) -> None:
    """One batch run of a domain: 'forms', 'workflow' or 'paths'.

    ``start`` and ``end`` choose which events decide what is recomputed; the
    result equals one run over the whole log.  ``as_of`` is the drop-off day; it
    defaults to the day of the newest form event.  ``initial`` maps report names
    to stored tables that seed targets which do not exist yet.
    """
    if domain == "forms":
        if as_of is None:
            as_of = newest_event_day(events, vocab)
        refresh_forms(events, target_root, as_of, start, end, vocab, initial)
    elif domain == "workflow":
        refresh_workflow(events, target_root, start, end, vocab, initial)
    elif domain == "paths":
        refresh_page_paths(events, table_path(target_root, "page_paths"), vocab)
    else:
        raise ValueError(f"unknown domain {domain!r}")


def seed_table(rows: DataFrame, target: str, report_name: str) -> None:
    """Write a whole report table (for example, copy stored rows into a new location)."""
    report = REPORTS[report_name]
    if report.date_column:
        write_partitioned(rows.select(*report.columns), target, report, overwrite="static")
    else:
        rows.select(*report.columns).write.mode("overwrite").parquet(target)


def sweep_retention(spark: SparkSession, target_root: str, as_of, days: int = 90,
                    initial: dict[str, DataFrame] | None = None) -> None:
    """Empty the dates of the four daily tables that are older than ``days`` before ``as_of``.

    Other dates, the undated definitions and the page paths are not touched.  Where a table
    does not exist yet, its ``initial`` rows are swept into it.
    """
    initial = initial or {}
    for name in DAILY_REPORTS:
        report = REPORTS[name]
        for target in (table_path(target_root, name), table_path(target_root, f"_base/{name}")):
            finish_write(spark, target, report)
            if path_exists(spark, target):
                dates = read_report(spark, target, report).select(report.date_column).distinct()
                expired = dates.join(apply_retention(dates, as_of, days), report.date_column, "left_anti")
                replace_rows(emptied_dates(expired, report), target, report)
            elif name in initial and not target.endswith(f"_base/{name}"):
                seed_table(apply_retention(initial[name], as_of, days), target, name)
