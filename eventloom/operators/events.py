"""Event-level operators: slicing by application and cutoff, typed payloads, validation.

The payload is a map of text values.  Each operator projects only the map keys
it needs into typed columns before any shuffle, so the wide maps never travel.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions import (
    as_instant,
    parse_bool,
    parse_decimal,
    parse_instant,
    parse_long,
    utc_date,
    written_date,
)
from eventloom.schemas import DEFAULT_VOCABULARY, EVENT_COLUMNS, Vocabulary

Instant = str | _dt.datetime | None


def slice_events(events: DataFrame, application: str | None = None, start: Instant = None,
                 end: Instant = None, closed: str = "right") -> DataFrame:
    """Keep one application's events inside a time range.

    ``start`` and ``end`` bound ``createdate``; ``closed`` says which bounds are
    inclusive ('right' gives start < t <= end, 'left' start <= t < end, 'both',
    'neither').  The application id must match exactly.  Comparisons are typed,
    so Parquet receives them as pushed filters.
    """
    cond = F.lit(True)
    if application is not None:
        cond = cond & (F.col("applicationid") == F.lit(application))
    lo, hi = as_instant(start), as_instant(end)
    if lo is not None:
        cond = cond & ((F.col("createdate") >= lo) if closed in ("left", "both")
                       else (F.col("createdate") > lo))
    if hi is not None:
        cond = cond & ((F.col("createdate") <= hi) if closed in ("right", "both")
                       else (F.col("createdate") < hi))
    return events.where(cond)


def is_new(cutoff: Instant) -> Column:
    """True for events after the cutoff (all events when there is none)."""
    lit = as_instant(cutoff)
    return F.lit(True) if lit is None else F.col("createdate") > lit


_PARSERS = {
    "text": lambda c: c,
    "long": parse_long,
    "decimal": parse_decimal,
    "double": lambda c: parse_decimal(c).cast("double"),
    "bool": parse_bool,
    "date": written_date,
    "instant": parse_instant,
}


def extract_properties(events: DataFrame, types, spec: dict[str, tuple[str, str]],
                       keep=("analyticskey", "createdate", "eventid"),
                       source: str = "eventproperties") -> DataFrame:
    """Events of the given types with map entries turned into typed columns.

    ``spec`` maps an output column to (map key, kind); kinds are 'text', 'long',
    'decimal', 'double', 'bool', 'date' (the written calendar date) and
    'instant'.  A missing key or malformed value gives null.
    """
    m = F.col(source)
    cols = [F.col(c) for c in keep]
    cols += [_PARSERS[kind](m[key]).alias(name) for name, (key, kind) in spec.items()]
    rows = events if types is None else events.where(F.col("eventid").isin(list(types)))
    return rows.select(*cols)


def _strict(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed``, but fail the job when ``raw`` is present and could not be parsed."""
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {what}: "), raw))).otherwise(parsed)


def form_events(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY,
                require_keys: bool = True, strict: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed form events: one row per event of the forms application.

    Columns of ``events`` named in ``keep`` are carried along.

    With ``require_keys`` (the default for metrics) rows without a tenant or a
    valid form id are skipped; with ``strict`` a present but malformed form or
    user id fails the job instead.  ``interaction_time`` is kept as
    a decimal so sums are exact; ``typed_form_events`` presents it as a double.
    """
    ep, ctx = F.col("eventproperties"), F.col("context")
    formid = parse_long(ep[vocab.form_id_key])
    user_id = parse_long(ep[vocab.user_id_key])
    if strict:
        formid = _strict(formid, ep[vocab.form_id_key], vocab.form_id_key)
        user_id = _strict(user_id, ep[vocab.user_id_key], vocab.user_id_key)
    df = events.where(F.col("applicationid") == F.lit(vocab.forms_app)).select(
        "analyticskey",
        "createdate",
        utc_date(F.col("createdate")).alias("date"),
        "eventid",
        formid.alias("formid"),
        user_id.alias("user_id"),
        "userid",
        ep[vocab.transaction_key].alias("form_transaction"),
        ctx[vocab.session_key].alias("session_id"),
        ep[vocab.field_name_key].alias("field_name"),
        parse_decimal(ep[vocab.interaction_time_key]).alias("interaction_time"),
        *keep,
    )
    if require_keys:
        df = df.where(F.col("analyticskey").isNotNull() & F.col("formid").isNotNull())
    return df


def typed_form_events(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Form events of the known types with their payload as typed columns."""
    df = form_events(events, vocab, require_keys=False)
    return df.where(F.col("eventid").isin(list(vocab.form_types))).withColumn(
        "interaction_time", F.col("interaction_time").cast("double"))


def workflow_events(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Typed workflow events: ids, the written report date, the change instant and measures.

    ``date`` is the calendar date written at the start of the payload's date
    (its offset is ignored); ``changed_at`` reads the same text as an instant.
    """
    ep = F.col("eventproperties")
    return events.where(F.col("applicationid") == F.lit(vocab.workflow_app)).select(
        "analyticskey",
        "createdate",
        "eventid",
        written_date(ep[vocab.date_key]).alias("date"),
        parse_instant(ep[vocab.date_key]).alias("changed_at"),
        parse_long(ep[vocab.definition_key]).alias("processid"),
        parse_long(ep[vocab.version_key]).alias("processversionid"),
        parse_long(ep[vocab.task_key]).alias("taskid"),
        ep[vocab.name_key].alias("name"),
        parse_decimal(ep[vocab.duration_key]).alias("duration"),
        ep[vocab.title_key].alias("title"),
        parse_bool(ep[vocab.active_key]).alias("active"),
    )


def quarantine_reason(vocab: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """The first failed check of a form or workflow event, or null when it passes."""
    ep, eid, app = F.col("eventproperties"), F.col("eventid"), F.col("applicationid")
    forms = app == F.lit(vocab.forms_app)
    workflow = app == F.lit(vocab.workflow_app)

    def bad(key: str) -> Column:
        return parse_long(ep[key]).isNull()

    instance = eid.isin(list(vocab.instance_types))
    task = eid == F.lit(vocab.task_complete)
    definition = eid.isin(list(vocab.definition_types))
    return (
        F.when(~(forms | workflow), F.lit(None))
        .when(F.col("analyticskey").isNull(), F.lit("no_tenant"))
        .when(forms & ~eid.isin(list(vocab.form_types)), F.lit("unknown_type"))
        .when(workflow & ~eid.isin(list(vocab.workflow_types)), F.lit("unknown_type"))
        .when(forms & bad(vocab.form_id_key), F.lit("bad_form_id"))
        .when(workflow & ~F.coalesce(ep[vocab.date_key].rlike(
            r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|$)"), F.lit(False)), F.lit("bad_date"))
        .when(workflow & (instance | definition) & bad(vocab.definition_key),
              F.lit("bad_definition"))
        .when(workflow & (instance | task) & bad(vocab.version_key), F.lit("bad_version"))
        .when(workflow & task & bad(vocab.task_key), F.lit("bad_task"))
    )


def split_quarantine(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY):
    """(passed, rejected): rejected form/workflow rows carry a ``reason`` column."""
    tagged = events.withColumn("reason", quarantine_reason(vocab))
    rejected = tagged.where(F.col("reason").isNotNull())
    passed = tagged.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    return passed, rejected
