"""The report catalog: one job per report, each taking (spark, data_dir).

``data_dir`` holds the event log (``event_log.parquet``) and the stored reports
(``stored_<report>.parquet``).  Each job reads what it needs, runs the operators
with the standard run's parameters (which every job also takes as keywords),
and returns the result DataFrame.  Jobs that must write a table write it into a
fresh run folder under the session's workspace and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import events as ev
from eventloom.operators import fields, forms, paths, quality, visits, workflow
from eventloom.schemas import DAILY_REPORTS, REPORTS, TASK_LOG_SCHEMA
from eventloom.session import run_dir
from eventloom.sources import read_events, read_report

# The standard run: events after CUTOFF are new, drop-offs are measured as of TODAY.
CUTOFF = "2024-03-01 00:00:00"
TODAY = "2024-03-31"
# Delta-merge workflow runs take the events since this instant (inclusive).
WORKFLOW_SINCE = "2024-02-01 00:00:00"
# The page the navigation lookups ask about: the busiest site's home page.
HOME_URL = "https://www.ulvaren.example/web/ulvaren/home"
# Example keys for the stored-report lookups.
LOOKUP_PROCESS_ID = 36401
LOOKUP_VERSION_ID = 36500
RETENTION_DAYS = 90


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log of ``data_dir`` with its declared schema."""
    return read_events(spark, _path(data_dir, "event_log"))


def load_stored(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    """A stored report of ``data_dir`` (``stored_<report>.parquet``) with its declared schema."""
    return read_report(spark, _path(data_dir, f"stored_{report}"), REPORTS[report])


def _fe(spark, data_dir):
    return ev.form_events(load_events(spark, data_dir))


def _we(spark, data_dir):
    return ev.workflow_events(load_events(spark, data_dir))


def _paths(spark, data_dir):
    return paths.page_paths(paths.page_edges(load_events(spark, data_dir)))


# --- event log -----------------------------------------------------------------------------

def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with its declared schema."""
    return load_events(spark, data_dir)


def slice_events(spark: SparkSession, data_dir: str, application: str = "forms",
                 cutoff: str = CUTOFF) -> DataFrame:
    """One application's events after the cutoff."""
    return ev.slice_events(load_events(spark, data_dir), application, start=cutoff)


def typed_form_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form events of the known types with their payload as typed columns."""
    return ev.typed_form_events(load_events(spark, data_dir))


def typed_workflow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workflow events with ids, written date, change instant and measures typed."""
    return ev.workflow_events(load_events(spark, data_dir))


def quarantine_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rejected form and workflow rows with the first failed check, written as a table.

    All other rows are written unchanged beside it, in ``passed``.
    """
    passed, rejected = ev.split_quarantine(load_events(spark, data_dir))
    root = run_dir(spark, "quarantine_events")
    target = target or f"{root}/quarantine"
    passed.write.parquet(f"{root}/passed")
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def tenant_app_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event volume per tenant, application and UTC day."""
    return quality.tenant_app_daily_volume(load_events(spark, data_dir))


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and surplus identical copies per application and day."""
    return quality.duplicate_event_rows(load_events(spark, data_dir))


def dedupe_event_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The event log without exact repeats, written as a table and read back."""
    target = target or f"{run_dir(spark, 'dedupe_event_log')}/event_log"
    quality.dedupe_event_log(load_events(spark, data_dir)).write.mode("overwrite").parquet(target)
    return read_events(spark, target)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, late rows (two hours or more) and the largest lateness per application and day."""
    return quality.late_arrivals(load_events(spark, data_dir))


# --- forms ---------------------------------------------------------------------------------

def form_sessions(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Form openings (views after the cutoff) per tenant, form and day."""
    return forms.form_sessions(_fe(spark, data_dir), cutoff)


def form_views(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Users whose first ever view of a form falls on each day, history within the tenant."""
    return forms.form_views(_fe(spark, data_dir), cutoff, scope="tenant")


def form_views_global(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """As form_views, but an earlier view in any tenant hides the user."""
    return forms.form_views(_fe(spark, data_dir), cutoff, scope="global")


def form_started(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Users whose first ever start of filling a form falls on each day."""
    return forms.form_started(_fe(spark, data_dir), cutoff, scope="tenant")


def form_started_global(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """As form_started, but an earlier start in any tenant hides the user."""
    return forms.form_started(_fe(spark, data_dir), cutoff, scope="global")


def form_conversions(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Submits after the cutoff per tenant, form and day, resubmits included."""
    return forms.form_conversions(_fe(spark, data_dir), cutoff)


def form_conversion_time(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Seconds from view to submit, summed per form and day of the last submit."""
    return forms.form_conversion_time(_fe(spark, data_dir), cutoff)


def form_dropoffs(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """Users active without submitting who have not come back by ``today``, per form and day."""
    return forms.form_dropoffs(_fe(spark, data_dir), today)


def form_daily(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
               today: str = TODAY) -> DataFrame:
    """The daily form report: views, sessions, starts, conversions, conversion time, drop-offs."""
    return forms.form_daily(_fe(spark, data_dir), cutoff, today, scope="tenant")


def form_funnel(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                today: str = TODAY) -> DataFrame:
    """The daily funnel with conversion rate = converted / sessions."""
    daily = form_daily(spark, data_dir, cutoff, today)
    return daily.select("analyticskey", "formid", "date", "sessions", "views", "started",
                        "converted",
                        F.when(F.col("sessions") != 0, F.col("converted") / F.col("sessions"))
                        .alias("conversion_rate"))


def tenant_daily_form_totals(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                             today: str = TODAY) -> DataFrame:
    """The daily form report summed over each tenant's forms, with a form count."""
    daily = form_daily(spark, data_dir, cutoff, today)
    measures = ["views", "sessions", "started", "converted", "convertedtotaltime", "dropoffs"]
    return daily.groupBy("analyticskey", "date").agg(
        F.count(F.lit(1)).alias("forms"), *[F.sum(m).alias(m) for m in measures])


def form_weekly_rollup(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                       today: str = TODAY) -> DataFrame:
    """The daily form report summed per tenant, form and week starting Monday."""
    from eventloom.functions import week_start

    daily = form_daily(spark, data_dir, cutoff, today)
    measures = ["views", "sessions", "started", "converted", "convertedtotaltime", "dropoffs"]
    return daily.groupBy("analyticskey", "formid", week_start(F.col("date")).alias("week_start")
                         ).agg(*[F.sum(m).alias(m) for m in measures])


def top_forms_by_conversions(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                             top: int = 5) -> DataFrame:
    """Each tenant's ``top`` forms by submits after the cutoff."""
    from pyspark.sql import Window

    conv = forms.form_conversions(_fe(spark, data_dir), cutoff)
    totals = conv.groupBy("analyticskey", "formid").agg(F.sum("converted").alias("converted"))
    w = Window.partitionBy("analyticskey").orderBy(F.desc("converted"), F.asc("formid"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("analyticskey", F.col("rank").cast("int"), "formid", "converted"))


def user_form_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first view, start and submit of each form, and submit count."""
    return forms.user_form_journey(_fe(spark, data_dir))


def form_resubmits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions submitted more than once, with their first and last time and days."""
    return forms.form_resubmits(_fe(spark, data_dir))


# --- fields --------------------------------------------------------------------------------

def field_interactions(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Blurs of named fields and their total interaction time per field and day."""
    return fields.field_interactions(_fe(spark, data_dir), cutoff)


def field_refills(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """A field's blurs minus its form's submits that day, where the form has submits."""
    return fields.field_refills(_fe(spark, data_dir), cutoff)


def field_daily(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The daily field report: interactions, time and refills per field and day."""
    return fields.field_daily(_fe(spark, data_dir), cutoff)


def field_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each field was reported empty, per field and day."""
    return fields.field_empty(_fe(spark, data_dir))


def field_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions left unsubmitted, booked on the last field they touched."""
    return fields.field_dropoffs(_fe(spark, data_dir))


def form_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field validation errors per field and day."""
    return fields.form_validation_errors(_fe(spark, data_dir))


def field_average_time(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Interactions, time and average time of each field over the whole period."""
    return fields.field_average_time(_fe(spark, data_dir), cutoff)


def slowest_fields(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The three fields of each form on which users spend the most time."""
    return fields.slowest_fields(fields.field_average_time(_fe(spark, data_dir), cutoff))


# --- workflow ------------------------------------------------------------------------------

def process_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances started, completed and removed and completion time per version and day."""
    return workflow.process_daily(_we(spark, data_dir))


def task_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task completions and their time per version, task, name and day."""
    return workflow.task_daily(_we(spark, data_dir))


def definition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change row per workflow definition create, update or remove event."""
    return workflow.definition_changes(_we(spark, data_dir))


def definition_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of each workflow definition: the latest dated change."""
    return workflow.definition_state(workflow.definition_changes(_we(spark, data_dir)))


def definition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct dated change of each definition with its validity interval."""
    return workflow.definition_history(workflow.definition_changes(_we(spark, data_dir)))


def active_definitions_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definitions per tenant: all, active and deleted."""
    return workflow.active_definitions_per_tenant(definition_state(spark, data_dir))


def process_average_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process totals per version over all days, with average completion time."""
    return workflow.process_average_duration(process_daily(spark, data_dir))


def task_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three tasks of each version with the longest average duration."""
    return workflow.task_bottlenecks(task_daily(spark, data_dir))


def open_instances_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance of open instances per version and day."""
    return workflow.open_instances_daily(process_daily(spark, data_dir))


def process_rows_by_definition(spark: SparkSession, data_dir: str,
                               processid: int = LOOKUP_PROCESS_ID) -> DataFrame:
    """Stored daily process rows of one definition (a pushed-down lookup)."""
    return workflow.workflow_lookup(load_stored(spark, data_dir, "process_daily"),
                                    processid=processid)


def task_rows_by_version(spark: SparkSession, data_dir: str,
                         processversionid: int = LOOKUP_VERSION_ID) -> DataFrame:
    """Stored daily task rows of one definition version (a pushed-down lookup)."""
    return workflow.workflow_lookup(load_stored(spark, data_dir, "task_daily"),
                                    processversionid=processversionid)


def deleted_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored definitions marked deleted."""
    return workflow.workflow_lookup(load_stored(spark, data_dir, "definitions"), deleted=True)


# --- page paths ----------------------------------------------------------------------------

def page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One navigation edge per event with a referrer and a URL, both trimmed."""
    return paths.page_edges(load_events(spark, data_dir))


def page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors went from each page to each other page (events, not users)."""
    return _paths(spark, data_dir)


def destination_total(spark: SparkSession, data_dir: str, url: str = HOME_URL) -> DataFrame:
    """Total arrivals at one page; 0 for a page nobody reached."""
    return paths.destination_total(_paths(spark, data_dir), url)


def destination_sources(spark: SparkSession, data_dir: str, url: str = HOME_URL) -> DataFrame:
    """The pages the arrivals at one page came from, with their counts."""
    return paths.destination_sources(_paths(spark, data_dir), url)


def next_page_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each next page's share of all moves leaving a page."""
    return paths.next_page_probabilities(_paths(spark, data_dir))


def entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals at each page from outside its site or from nowhere."""
    return paths.entry_pages(paths.page_edges(load_events(spark, data_dir)))


def page_paths_by_tenant_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-to-page counts per tenant and day."""
    return paths.page_paths_by_tenant_day(load_events(spark, data_dir))


def approx_top_destinations(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` pages by arrivals."""
    return paths.approx_top_destinations(paths.page_edges(load_events(spark, data_dir)), top)


def page_paths_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page paths answered through SQL over the registered ``events`` and ``paths`` views."""
    from eventloom.plans.sql_views import page_paths_sql as run_sql

    return run_sql(spark, load_events(spark, data_dir))


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit: views, first and last time, entry and exit page."""
    return visits.page_visits(load_events(spark, data_dir))


def top_page_journeys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most common runs of three consecutive pages within visits."""
    return visits.top_page_journeys(load_events(spark, data_dir), top)


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of every page of the navigation graph."""
    from eventloom.operators.graph import page_rank as rank

    return rank(_paths(spark, data_dir))


def pages_reachable(spark: SparkSession, data_dir: str, start: str = HOME_URL) -> DataFrame:
    """Pages reachable from ``start`` with the fewest clicks needed."""
    from eventloom.operators.graph import pages_reachable as reach

    return reach(_paths(spark, data_dir), start)


def page_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected islands of the navigation graph, labelled by their smallest page."""
    from eventloom.operators.graph import page_graph_components as components

    return components(_paths(spark, data_dir))


def approx_form_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers per tenant, form and day."""
    from eventloom.operators import approx

    return approx.approx_form_viewers(_fe(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per tenant and day, any application."""
    from eventloom.operators import approx

    return approx.approx_daily_active_users(load_events(spark, data_dir))


def approx_conversion_time_quantiles(spark: SparkSession, data_dir: str,
                                     cutoff: str = CUTOFF) -> DataFrame:
    """Approximate median and 90th percentile of conversion seconds per form."""
    from eventloom.operators import approx

    return approx.approx_conversion_time_quantiles(_fe(spark, data_dir), cutoff)


def submit_propensity(spark: SparkSession, data_dir: str, train_before: str = CUTOFF) -> DataFrame:
    """Chance that each transaction begun from ``train_before`` on is submitted."""
    from eventloom.operators import insights

    return insights.submit_propensity(_fe(spark, data_dir), train_before)


def daily_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each form's daily views for the seven days after the log ends."""
    from eventloom.operators import insights

    return insights.daily_views_forecast(_fe(spark, data_dir))


def task_duration_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected completion time of each task from its completed durations."""
    from eventloom.operators import insights

    return insights.task_duration_estimate(_we(spark, data_dir))


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant days whose event volume departs sharply from the weeks before."""
    from eventloom.operators import insights

    return insights.event_volume_anomalies(load_events(spark, data_dir))


# --- refreshes and merges ------------------------------------------------------------------

def _seeded_root(spark: SparkSession, data_dir: str, job: str, reports) -> str:
    """A fresh run folder holding copies of the stored reports, as a deployment has them."""
    from eventloom.plans.refresh import seed_table, table_path

    root = run_dir(spark, job)
    for name in reports:
        seed_table(load_stored(spark, data_dir, name), table_path(root, name), name)
    return root


def _read_back(spark: SparkSession, root: str, name: str) -> DataFrame:
    from eventloom.plans.refresh import table_path

    return read_report(spark, table_path(root, name), REPORTS[name])


def _stored_frames(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: load_stored(spark, data_dir, n) for n in names}


def forms_refresh(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """Recompute the form and field reports over the whole log onto the stored ones."""
    from eventloom.plans.refresh import refresh_reports

    root = run_dir(spark, "forms_refresh")
    refresh_reports(load_events(spark, data_dir), root, "forms", as_of=today,
                    initial=_stored_frames(spark, data_dir, ["form_daily", "field_daily"]))
    return _read_back(spark, root, "form_daily")


def field_daily_refresh(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """As forms_refresh, returning the field report."""
    from eventloom.plans.refresh import refresh_reports

    root = run_dir(spark, "field_daily_refresh")
    refresh_reports(load_events(spark, data_dir), root, "forms", as_of=today,
                    initial=_stored_frames(spark, data_dir, ["form_daily", "field_daily"]))
    return _read_back(spark, root, "field_daily")


def _workflow_refresh_root(spark: SparkSession, data_dir: str, job: str) -> str:
    from eventloom.plans.refresh import refresh_reports

    root = run_dir(spark, job)
    refresh_reports(load_events(spark, data_dir), root, "workflow",
                    initial=_stored_frames(spark, data_dir,
                                           ["process_daily", "task_daily", "definitions"]))
    return root


def workflow_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute process, task and definition reports from the whole log onto the stored ones."""
    return _read_back(spark, _workflow_refresh_root(spark, data_dir, "workflow_refresh"),
                      "process_daily")


def task_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """As workflow_refresh, returning the task report."""
    return _read_back(spark, _workflow_refresh_root(spark, data_dir, "task_daily_refresh"),
                      "task_daily")


def definitions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold every dated definition change of the log into the stored state and overwrite it."""
    from eventloom.plans.refresh import refresh_definitions, table_path

    root = _seeded_root(spark, data_dir, "definitions_refresh", ["definitions"])
    changes = workflow.definition_changes(_we(spark, data_dir))
    refresh_definitions(changes, table_path(root, "definitions"))
    return _read_back(spark, root, "definitions")


def page_paths_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored navigation table from the whole log (none of its rows survive)."""
    from eventloom.plans.refresh import refresh_reports

    root = _seeded_root(spark, data_dir, "page_paths_refresh", ["page_paths"])
    refresh_reports(load_events(spark, data_dir), root, "paths")
    return _read_back(spark, root, "page_paths")


def retention_sweep(spark: SparkSession, data_dir: str, as_of: str = TODAY,
                    days: int = RETENTION_DAYS) -> DataFrame:
    """Expire daily rows older than ``days`` before ``as_of`` in all four daily tables."""
    from eventloom.plans.refresh import sweep_retention

    root = run_dir(spark, "retention_sweep")
    sweep_retention(spark, root, as_of, days, initial=_stored_frames(
        spark, data_dir, ["form_daily", "field_daily", "process_daily", "task_daily"]))
    return _read_back(spark, root, "form_daily")


def _write_merged(spark: SparkSession, job: str, name: str, merged: DataFrame) -> DataFrame:
    from eventloom.plans.refresh import seed_table, table_path

    root = run_dir(spark, job)
    seed_table(merged, table_path(root, name), name)
    return _read_back(spark, root, name)


def forms_delta_merge(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                      today: str | None = None) -> DataFrame:
    """Fold the daily form metrics of events after the cutoff into the stored totals:
    sums for counts and time, the larger value for drop-offs (measured as of the cutoff day)."""
    from eventloom.operators.rollup import merge_rollup

    deltas = forms.form_daily(_fe(spark, data_dir), cutoff, today or cutoff[:10])
    merged = merge_rollup(load_stored(spark, data_dir, "form_daily"), deltas, REPORTS["form_daily"])
    return _write_merged(spark, "forms_delta_merge", "form_daily", merged)


def field_delta_merge(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Add the daily field metrics of events after the cutoff to the stored totals."""
    from eventloom.operators.rollup import merge_rollup

    deltas = fields.field_daily(_fe(spark, data_dir), cutoff)
    merged = merge_rollup(load_stored(spark, data_dir, "field_daily"), deltas,
                          REPORTS["field_daily"])
    return _write_merged(spark, "field_delta_merge", "field_daily", merged)


def _workflow_since(spark: SparkSession, data_dir: str, since: str) -> DataFrame:
    events = ev.slice_events(load_events(spark, data_dir), None, start=since, closed="left")
    return ev.workflow_events(events)


def process_daily_merge(spark: SparkSession, data_dir: str,
                        since: str = WORKFLOW_SINCE) -> DataFrame:
    """Add the process counts of events since ``since`` (inclusive) to the stored totals."""
    from eventloom.operators.rollup import merge_rollup

    deltas = workflow.process_daily(_workflow_since(spark, data_dir, since))
    merged = merge_rollup(load_stored(spark, data_dir, "process_daily"), deltas,
                          REPORTS["process_daily"])
    return _write_merged(spark, "process_daily_merge", "process_daily", merged)


def task_daily_merge(spark: SparkSession, data_dir: str, since: str = WORKFLOW_SINCE) -> DataFrame:
    """Add the task counts of events since ``since`` (inclusive) to the stored totals."""
    from eventloom.operators.rollup import merge_rollup

    deltas = workflow.task_daily(_workflow_since(spark, data_dir, since))
    merged = merge_rollup(load_stored(spark, data_dir, "task_daily"), deltas,
                          REPORTS["task_daily"])
    return _write_merged(spark, "task_daily_merge", "task_daily", merged)


def definition_state_merge(spark: SparkSession, data_dir: str,
                           since: str = WORKFLOW_SINCE) -> DataFrame:
    """Apply definition changes since ``since`` to the stored definition state."""
    changes = workflow.definition_changes(_workflow_since(spark, data_dir, since))
    state = workflow.definition_state(changes, load_stored(spark, data_dir, "definitions"))
    return _write_merged(spark, "definition_state_merge", "definitions", state)


# --- streams -------------------------------------------------------------------------------

def _stored_paths(data_dir: str, names) -> dict[str, str]:
    return {n: _path(data_dir, f"stored_{n}") for n in names}


def forms_stream(spark: SparkSession, data_dir: str, today: str = TODAY,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log onto copies of the stored form and field reports; return the form table."""
    from eventloom.streaming.reports import stream_reports

    names = ["form_daily", "field_daily"]
    root = run_dir(spark, "forms_stream")
    stream_reports(spark, _path(data_dir, "event_log"), root, "forms", f"{root}/_checkpoint",
                   as_of=today, base=_stored_paths(data_dir, names),
                   max_files_per_trigger=max_files_per_trigger)
    return _read_back(spark, root, "form_daily")


def workflow_stream(spark: SparkSession, data_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log onto copies of the stored workflow reports; return the process table."""
    from eventloom.streaming.reports import stream_reports

    names = ["process_daily", "task_daily", "definitions"]
    root = run_dir(spark, "workflow_stream")
    stream_reports(spark, _path(data_dir, "event_log"), root, "workflow", f"{root}/_checkpoint",
                   base=_stored_paths(data_dir, names),
                   max_files_per_trigger=max_files_per_trigger)
    return _read_back(spark, root, "process_daily")


def page_paths_stream(spark: SparkSession, data_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log into the navigation table; each edge counted once per event."""
    from eventloom.streaming.reports import current_page_paths, stream_reports

    root = run_dir(spark, "page_paths_stream")
    stream_reports(spark, _path(data_dir, "event_log"), root, "paths", f"{root}/_checkpoint",
                   max_files_per_trigger=max_files_per_trigger)
    return current_page_paths(spark, root)


def _streamed(spark, data_dir, job, aggregate, keys, max_files_per_trigger):
    """The rows that a streaming aggregate of the log ends with."""
    from eventloom.sources import stream_events
    from eventloom.streaming.totals import current_rows, stream_changes

    root = run_dir(spark, job)
    events = stream_events(spark, _path(data_dir, "event_log"), max_files_per_trigger)
    stream_changes(aggregate(events), f"{root}/changes", f"{root}/_checkpoint")
    return current_rows(spark, f"{root}/changes", keys)


def tenant_event_counts_5min(spark: SparkSession, data_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming event counts per tenant and application in five-minute windows."""
    from eventloom.streaming import windows

    return _streamed(spark, data_dir, "tenant_event_counts_5min", windows.tenant_event_counts,
                     ["analyticskey", "applicationid", "window_start"], max_files_per_trigger)


def form_views_sliding_hour(spark: SparkSession, data_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form views in one-hour windows sliding every five minutes."""
    from eventloom.streaming import windows

    return windows.form_view_windows(
        _streamed(spark, data_dir, "form_views_sliding_hour", windows.form_view_slots,
                  ["analyticskey", "formid", "slot"], max_files_per_trigger))


def page_session_windows(spark: SparkSession, data_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming activity sessions of visits, split by 30 minutes without events."""
    from eventloom.streaming import windows

    return windows.session_report(windows.listed_sessions(
        _streamed(spark, data_dir, "page_session_windows", windows.streaming_sessions,
                  windows.VISIT_KEYS, max_files_per_trigger)))


# --- people, waiting tasks and published figures -----------------------------------------------

def pages_before_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page people viewed last before they submitted each form."""
    from eventloom.operators import last_pages

    return last_pages.pages_before_submit(load_events(spark, data_dir))


def task_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many workflow tasks wait at the end of each day, and how long the oldest has waited."""
    from eventloom.operators import tasks

    return tasks.task_backlog_daily(
        spark.read.schema(TASK_LOG_SCHEMA).parquet(_path(data_dir, "task_log")))


def assignee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tasks each person has held, for how long, and how many they completed or passed on."""
    from eventloom.operators import tasks

    return tasks.assignee_workload(
        spark.read.schema(TASK_LOG_SCHEMA).parquet(_path(data_dir, "task_log")))


def visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a week's new visitors come back in each later week."""
    from eventloom.operators import cohorts

    return cohorts.visitor_cohorts(load_events(spark, data_dir))


def event_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the log into a store by application and day, each event once; what each day holds."""
    from eventloom.plans import event_store

    store = run_dir(spark, "event_store_ingest")
    event_store.take_in(load_events(spark, data_dir), store)
    return event_store.stored_days(spark, store)


def form_field_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users reached each field of a form each day, and how many of them submitted."""
    return fields.form_field_funnel(_fe(spark, data_dir))


def session_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known people that each session is linked with through events in common."""
    from eventloom.operators import identity

    return identity.session_owners(load_events(spark, data_dir))


def pseudonymized_log(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """A copy of the log for analysts, with pseudonyms for user ids and without addresses.

    Without a ``secret`` the run uses a new one that nobody keeps.
    """
    import secrets

    from eventloom.operators import identity

    target = f"{run_dir(spark, 'pseudonymized_log')}/event_log"
    identity.pseudonymize(load_events(spark, data_dir), secret or secrets.token_bytes(32)).write.parquet(target)
    return read_events(spark, target)


def form_figures_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's form figures as they stood after every day on which late events changed them."""
    from eventloom.plans import arrivals

    root = run_dir(spark, "form_figures_as_known")
    arrivals.store_by_arrival_day(load_events(spark, data_dir), f"{root}/arrivals")
    arrivals.count_new_arrivals(spark, f"{root}/arrivals", f"{root}/figures")
    return arrivals.figures_as_known(spark, f"{root}/figures")


def page_paths_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's page-to-page counts, published as snapshots that can't be overwritten."""
    from eventloom.plans import monthly

    target, events = run_dir(spark, "page_paths_monthly"), load_events(spark, data_dir)
    for month in monthly.months_of(events):
        monthly.publish_month(events, month, target)
    return monthly.published_months(spark, target)


def report_reconciliation(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """Where the stored daily reports disagree with the event log, counted per report and date."""
    from eventloom.plans import reconcile

    return reconcile.reconcile_reports(
        load_events(spark, data_dir), _stored_frames(spark, data_dir, DAILY_REPORTS), today,
        run_dir(spark, "report_reconciliation"))


def abandoned_forms_stream(spark: SparkSession, data_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log into a current list of the people who left a form unfinished."""
    from eventloom.streaming import abandoned

    return abandoned.abandoned_forms(_streamed(
        spark, data_dir, "abandoned_forms_stream", abandoned.form_activity, abandoned.PERSON,
        max_files_per_trigger))
