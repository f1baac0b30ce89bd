"""Streams that keep form, field, workflow and page-path reports equal to a batch refresh.

The log is read as a file stream in arrival order.  The report tables start
from the stored reports given as ``base``.  Workflow reports and page paths are plain
aggregates, which Spark's streaming state holds; a batch writes the rows it changed.

The form report counts first views and absences, which need a form's whole history and so
are no plain aggregate.  There every micro-batch

1. writes mergeable partial aggregates of its events (replay-safe, see ``state``),
2. finds the forms it touches,
3. recomputes those forms from the merged partials, and
4. rewrites only the date partitions holding them.

Late rows land in the rows of their own dates, so after any sequence of batches, stops and
restarts the tables equal one batch refresh over the same events.  There is no watermark:
it would drop late rows and forget first views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import events as ev
from eventloom.operators import fields, forms, paths, workflow
from eventloom.plans.refresh import form_reports, last_as_of, record_as_of
from eventloom.schemas import (
    DEFAULT_VOCABULARY,
    DEFINITIONS,
    FIELD_DAILY,
    FORM_DAILY,
    PAGE_PATHS,
    PROCESS_DAILY,
    TASK_DAILY,
    Report,
    Vocabulary,
)
from eventloom.sources import read_report, stream_events, upsert_report
from eventloom.sources.sinks import materialize, replace_groups
from eventloom.streaming.state import PartialStore
from eventloom.streaming.totals import current_rows, stream_changes

FORM_SCOPE = ["analyticskey", "formid"]


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _scoped(store: PartialStore, spark: SparkSession, groups: DataFrame, keys) -> DataFrame:
    return store.read(spark).join(groups, keys, "left_semi")


class FormsBatch:
    """Batch handler for the form and field reports.

    Drop-offs are measured on ``as_of``, or on the day of the newest event read so far when
    it is None.  When that day moves, the batch recomputes every form, not only its own.
    """

    def __init__(self, target_root: str, as_of=None, base: dict[str, str] | None = None,
                 vocab: Vocabulary = DEFAULT_VOCABULARY):
        self.root, self.as_of, self.base, self.vocab = target_root, as_of, base or {}, vocab
        state = _table(target_root, "_state")
        self.activity = PartialStore(state, "form_activity", forms.combine_activity)
        self.sessions = PartialStore(state, "form_sessions", forms.combine_sessions)
        self.blurs = PartialStore(state, "field_blurs", fields.combine_blurs)

    def _base(self, spark, name, report):
        if name not in self.base:
            return None
        return read_report(spark, self.base[name], report)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fe = ev.form_events(batch, self.vocab).persist()
        touched = fe.select(*FORM_SCOPE).distinct().persist()
        try:
            self.activity.put(forms.daily_activity(fe, None, self.vocab), batch_id)
            self.sessions.put(forms.session_partials(fe, None, self.vocab), batch_id)
            self.blurs.put(fields.blur_partials(fe, None, self.vocab), batch_id)
            as_of = self.as_of or self.activity.read(spark).agg(F.max("date")).first()[0]
            moved = last_as_of(spark, self.root) != str(as_of)
            if as_of is not None:
                self._update(spark, self.activity.read(spark).select(*FORM_SCOPE).distinct()
                             if moved else touched, as_of)
                record_as_of(spark, self.root, as_of)
        finally:
            touched.unpersist()
            fe.unpersist()

    def _update(self, spark: SparkSession, touched: DataFrame, as_of) -> None:
        activity = forms.combine_activity(_scoped(self.activity, spark, touched, FORM_SCOPE))
        sessions = forms.combine_sessions(_scoped(self.sessions, spark, touched, FORM_SCOPE))
        blurs = fields.combine_blurs(_scoped(self.blurs, spark, touched, FORM_SCOPE))
        form_rows, field_rows = form_reports(activity, sessions, blurs, as_of)
        base_form = self._base(spark, "form_daily", FORM_DAILY)
        base_field = self._base(spark, "field_daily", FIELD_DAILY)
        replace_groups(form_rows, _table(self.root, "form_daily"), FORM_DAILY, FORM_SCOPE, touched,
                       base_form, initial=base_form)
        replace_groups(field_rows, _table(self.root, "field_daily"), FIELD_DAILY, FORM_SCOPE,
                       touched, base_field, initial=base_field)


def workflow_totals(spark: SparkSession, source: str, target_root: str, checkpoint: str,
                    base: dict[str, str] | None = None, processing_time: str | None = None,
                    max_files_per_trigger: int | None = None,
                    vocab: Vocabulary = DEFAULT_VOCABULARY) -> list:
    """One stream per workflow report; Spark's state holds its aggregate.

    A batch gets the rows it changed with their totals over all events so far, and upserts
    these.  Writing a total twice changes nothing, so a replayed batch does no harm.
    """
    def stored(name: str) -> DataFrame | None:
        return read_report(spark, base[name], name) if name in (base or {}) else None

    def definitions(latest: DataFrame) -> DataFrame:
        known = stored("definitions")
        if known is not None:
            mine = known.join(latest.select(*workflow.DEFINITION_KEYS), workflow.DEFINITION_KEYS, "left_semi")
            latest = latest.unionByName(workflow.stored_candidates(mine))
        return workflow.latest_per_key(latest, vocab)

    events = ev.workflow_events(stream_events(spark, source, max_files_per_trigger), vocab)
    totals = [
        (PROCESS_DAILY, workflow.process_partials(events, vocab), workflow.process_report),
        (TASK_DAILY, workflow.task_partials(events, vocab), workflow.task_report),
        (DEFINITIONS, workflow.latest_changes(workflow.definition_changes(events, vocab), vocab), definitions),
    ]

    def upsert(report: Report, finish):
        def store(changed: DataFrame, batch_id: int) -> None:
            upsert_report(finish(materialize(changed)), _table(target_root, report.name), report,
                          stored(report.name))
        return store

    return [run_stream(total, upsert(report, finish), f"{checkpoint}/{report.name}", processing_time, "update")
            for report, total, finish in totals]


def run_stream(rows: DataFrame, handler, checkpoint: str, processing_time: str | None = None,
               mode: str = "append"):
    """Run ``handler`` for every micro-batch of a stream.

    Without ``processing_time`` the stream processes everything available and
    stops (``availableNow``); with it the query keeps running on that trigger and
    is returned.  Progress lives in ``checkpoint``, so a restart resumes after the
    last committed batch.
    """
    writer = (rows.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_reports(spark: SparkSession, source: str, target_root: str, domain: str,
                   checkpoint: str, as_of=None, base: dict[str, str] | None = None,
                   processing_time: str | None = None,
                   max_files_per_trigger: int | None = None,
                   vocab: Vocabulary = DEFAULT_VOCABULARY) -> list:
    """Keep the tables of one domain ('forms', 'workflow', 'paths') under ``target_root``
    current while the log at ``source`` grows; returns the streaming queries.

    ``base`` maps report names to the stored tables the reports started from; their rows
    survive where the log has no key.  ``as_of`` fixes the day drop-offs are measured on; by
    default it follows the newest event.  Page paths are stored as changes, which
    ``current_page_paths`` reads."""
    if domain == "workflow":
        return workflow_totals(spark, source, target_root, checkpoint, base, processing_time,
                               max_files_per_trigger, vocab)
    events = stream_events(spark, source, max_files_per_trigger)
    if domain == "forms":
        return [run_stream(events, FormsBatch(target_root, as_of, base, vocab), checkpoint, processing_time)]
    if domain == "paths":
        return [stream_changes(paths.page_paths(paths.page_edges(events, vocab)),
                               _table(target_root, "page_path_changes"), checkpoint, processing_time)]
    raise ValueError(f"unknown domain {domain!r}")


def current_page_paths(spark: SparkSession, target_root: str) -> DataFrame:
    """The navigation table that the 'paths' stream keeps under ``target_root``."""
    return current_rows(spark, _table(target_root, "page_path_changes"), list(PAGE_PATHS.keys))
