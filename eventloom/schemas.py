"""Schemas of the event log and of the six report tables, and the event vocabulary."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The event log as the collector stores it, in column order.
EVENT_SCHEMA = T.StructType([
    T.StructField("partitionkey", T.StringType()),
    T.StructField("createdate", T.TimestampType()),
    T.StructField("applicationid", T.StringType()),
    T.StructField("analyticskey", T.StringType()),
    T.StructField("eventid", T.StringType()),
    T.StructField("clientip", T.StringType()),
    T.StructField("context", T.MapType(T.StringType(), T.StringType())),
    T.StructField("eventproperties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("userid", T.StringType()),
])
# Messages about single workflow tasks, a feed of its own.
TASK_LOG_SCHEMA = T.StructType([
    T.StructField("messageid", T.LongType()),
    T.StructField("createdate", T.TimestampType()),
    T.StructField("analyticskey", T.StringType()),
    T.StructField("eventid", T.StringType()),
    T.StructField("tasktokenid", T.LongType()),
    T.StructField("processversionid", T.LongType()),
    T.StructField("taskid", T.LongType()),
    T.StructField("assigneeid", T.LongType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


S, L, D, B, DT, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(),
                      T.DateType(), T.TimestampType())


@dataclass(frozen=True)
class Report:
    """A stored report: schema, primary key, and how a merge folds each measure."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    reducers: dict[str, str] = field(default_factory=dict)
    date_column: str | None = "date"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def measures(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]


FORM_DAILY = Report(
    "form_daily",
    _schema(("analyticskey", S), ("formid", L), ("date", DT), ("views", L), ("sessions", L),
            ("started", L), ("converted", L), ("convertedtotaltime", L), ("dropoffs", L)),
    ("analyticskey", "formid", "date"),
    {"views": "sum", "sessions": "sum", "started": "sum", "converted": "sum",
     "convertedtotaltime": "sum", "dropoffs": "max"},
)
FIELD_DAILY = Report(
    "field_daily",
    _schema(("analyticskey", S), ("formid", L), ("field", S), ("date", DT), ("interactions", L),
            ("totaltime", D), ("empty", L), ("refilled", L), ("dropoffs", L)),
    ("analyticskey", "formid", "field", "date"),
    {"interactions": "sum", "totaltime": "sum", "empty": "sum", "refilled": "sum",
     "dropoffs": "sum"},
)
PROCESS_DAILY = Report(
    "process_daily",
    _schema(("analyticskey", S), ("date", DT), ("processid", L), ("processversionid", L),
            ("totalcompleted", L), ("totalduration", L), ("totalremoved", L), ("totalstarted", L)),
    ("analyticskey", "date", "processid", "processversionid"),
    {"totalcompleted": "sum", "totalduration": "sum", "totalremoved": "sum",
     "totalstarted": "sum"},
)
TASK_DAILY = Report(
    "task_daily",
    _schema(("analyticskey", S), ("date", DT), ("processversionid", L), ("taskid", L),
            ("name", S), ("total", L), ("totalduration", L)),
    ("analyticskey", "date", "processversionid", "taskid", "name"),
    {"total": "sum", "totalduration": "sum"},
)
DEFINITIONS = Report(
    "definitions",
    _schema(("analyticskey", S), ("processid", L), ("active", B), ("deleted", B), ("title", S),
            ("changed_at", TS)),
    ("analyticskey", "processid"),
    date_column=None,
)
PAGE_PATHS = Report(
    "page_paths",
    _schema(("source", S), ("destination", S), ("total", L)),
    ("source", "destination"),
    {"total": "sum"},
    date_column=None,
)

REPORTS: dict[str, Report] = {r.name: r for r in
                              (FORM_DAILY, FIELD_DAILY, PROCESS_DAILY, TASK_DAILY, DEFINITIONS,
                               PAGE_PATHS)}
DAILY_REPORTS = ("form_daily", "field_daily", "process_daily", "task_daily")


@dataclass(frozen=True)
class Vocabulary:
    """Application ids, event types and property keys; all configurable."""

    forms_app: str = "forms"
    workflow_app: str = "workflow"
    pages_app: str = "pages"
    # Form event types: the funnel events, then the field and page events.
    form_view: str = "FORM_VIEW"
    form_submit: str = "FORM_SUBMIT"
    started_filling: str = "FIELD_STARTED_FILLING"
    field_blur: str = "FIELD_BLUR"
    field_focus: str = "FIELD_FOCUS"
    field_empty: str = "FIELD_EMPTY"
    field_validation_error: str = "FIELD_VALIDATION_ERROR"
    form_types: tuple[str, ...] = (
        "FORM_VIEW", "FORM_SUBMIT", "FIELD_STARTED_FILLING", "FIELD_BLUR", "FIELD_FOCUS",
        "FIELD_EMPTY", "FIELD_LOADED", "FIELD_VALIDATION_ERROR", "FORM_PAGE_SHOW",
        "FORM_PAGE_HIDE", "FORM_VALIDATION_ERROR",
    )
    # Workflow event types.
    instance_create: str = "INSTANCE_CREATE"
    instance_complete: str = "INSTANCE_COMPLETE"
    instance_remove: str = "INSTANCE_REMOVE"
    task_complete: str = "TASK_COMPLETE"
    definition_create: str = "DEFINITION_CREATE"
    definition_update: str = "DEFINITION_UPDATE"
    definition_remove: str = "DEFINITION_REMOVE"
    # Property and context keys.
    form_id_key: str = "formId"
    user_id_key: str = "userId"
    transaction_key: str = "formTransaction"
    field_name_key: str = "fieldName"
    interaction_time_key: str = "interactionTime"
    session_key: str = "sessionId"
    url_key: str = "url"
    referrer_key: str = "referrer"
    date_key: str = "date"
    definition_key: str = "definitionId"
    version_key: str = "definitionVersionId"
    task_key: str = "taskId"
    name_key: str = "name"
    duration_key: str = "duration"
    title_key: str = "title"
    active_key: str = "active"

    @property
    def instance_types(self) -> tuple[str, str, str]:
        return (self.instance_create, self.instance_complete, self.instance_remove)

    @property
    def definition_types(self) -> tuple[str, str, str]:
        return (self.definition_create, self.definition_update, self.definition_remove)

    @property
    def workflow_types(self) -> tuple[str, ...]:
        return self.instance_types + (self.task_complete,) + self.definition_types


DEFAULT_VOCABULARY = Vocabulary()
