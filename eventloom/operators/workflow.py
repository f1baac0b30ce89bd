"""Workflow reports: daily process and task throughput, and definition state.

The report date is the calendar date written in the payload's ``date`` (its
offset is ignored), not the event's collection time.  Durations are summed as
decimals and truncated toward zero; a total beyond 64 bits is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import exact_total
from eventloom.schemas import DEFAULT_VOCABULARY, DEFINITIONS, PROCESS_DAILY, TASK_DAILY, Vocabulary

PROCESS_KEYS = list(PROCESS_DAILY.keys)
TASK_KEYS = list(TASK_DAILY.keys)
DEFINITION_KEYS = list(DEFINITIONS.keys)


def _duration():
    """The parsed duration; a value beyond 64 bits counts as unparseable."""
    return F.when(F.col("duration").try_cast("bigint").isNotNull(), F.col("duration"))


def process_partials(we: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per (tenant, day, definition, version): instance counts and the exact decimal sum of
    completion durations.  Partials of separate batches merge with ``combine_process``."""
    eid = F.col("eventid")
    rows = we.where(eid.isin(list(vocab.instance_types))
                    & F.col("analyticskey").isNotNull() & F.col("processid").isNotNull()
                    & F.col("processversionid").isNotNull() & F.col("date").isNotNull())
    complete = eid == vocab.instance_complete
    return rows.groupBy(*PROCESS_KEYS).agg(
        F.count_if(complete).alias("totalcompleted"),
        exact_total(F.when(complete, _duration())).alias("duration_sum"),
        F.count_if(eid == vocab.instance_remove).alias("totalremoved"),
        F.count_if(eid == vocab.instance_create).alias("totalstarted"),
    )


def combine_process(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*PROCESS_KEYS).agg(
        exact_total(F.col("duration_sum")).alias("duration_sum"),
        *[F.sum(c).alias(c) for c in ("totalcompleted", "totalremoved", "totalstarted")])


def process_report(parts: DataFrame) -> DataFrame:
    """The process_daily columns from (combined) partials; durations truncated toward zero."""
    return parts.select(*PROCESS_KEYS, "totalcompleted",
                        F.col("duration_sum").try_cast("bigint").alias("totalduration"),
                        "totalremoved", "totalstarted")


def process_daily(we: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Instances started, completed and removed, and completion time, per version and day.

    One aggregate with conditional counts replaces a scan per event type.
    """
    return process_report(process_partials(we, vocab))


def task_partials(we: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per (tenant, day, version, task, name): completions and the decimal duration sum."""
    rows = we.where((F.col("eventid") == vocab.task_complete)
                    & F.col("analyticskey").isNotNull() & F.col("processversionid").isNotNull()
                    & F.col("taskid").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy(*TASK_KEYS).agg(
        F.count(F.lit(1)).alias("total"),
        exact_total(_duration()).alias("duration_sum"),
    )


def combine_tasks(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*TASK_KEYS).agg(F.sum("total").alias("total"),
                                         exact_total(F.col("duration_sum")).alias("duration_sum"))


def task_report(parts: DataFrame) -> DataFrame:
    return parts.select(*TASK_KEYS, "total",
                        F.col("duration_sum").try_cast("bigint").alias("totalduration"))


def task_daily(we: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Task completions and their time per (tenant, day, version, task, name).

    The name is part of the key, so a renamed task gives two rows; a missing name
    is its own group.
    """
    return task_report(task_partials(we, vocab))


def definition_changes(we: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One change row per definition create, update or remove event; only removes delete."""
    eid = F.col("eventid")
    return we.where(eid.isin(list(vocab.definition_types)) & F.col("analyticskey").isNotNull()
                    & F.col("processid").isNotNull()).select(
        "analyticskey", "processid", eid.alias("change"), "title", "active",
        (eid == vocab.definition_remove).alias("deleted"), "changed_at",
    )


def change_rank(vocab: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Preference among changes at the same instant: remove, then update, then create."""
    c = F.col("change")
    return (F.when(c == vocab.definition_remove, 0).when(c == vocab.definition_update, 1)
            .when(c == vocab.definition_create, 2).otherwise(3))


def _preference(vocab: Vocabulary) -> list[Column]:
    return [F.col("changed_at").desc_nulls_last(), F.col("source_rank").asc(),
            change_rank(vocab).asc(), F.col("title").asc_nulls_last(),
            F.col("active").asc_nulls_last()]


def latest_per_key(candidates: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The winning candidate per (tenant, definition), whole row.

    Greatest ``changed_at`` first (null loses), then events before stored rows,
    then remove, update, create, then the smaller title (null last), then
    active false before true before null.  ``row_number`` lets Spark plan a
    window group limit.
    """
    w = Window.partitionBy(*DEFINITION_KEYS).orderBy(*_preference(vocab))
    return (candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*DEFINITIONS.columns, *keep))


def latest_changes(changes: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The winning dated change per (tenant, definition) as a state candidate.

    The same choice as ``latest_per_key``, written as one aggregate so that it also works on
    a stream.
    """
    first = F.struct((-F.unix_micros("changed_at")).alias("age"), change_rank(vocab).alias("rank"),
                     F.isnull("title").alias("untitled"), "title", F.isnull("active").alias("unknown"),
                     "active", "deleted", "changed_at", "change")
    best = (changes.where("changed_at is not null").groupBy(*DEFINITION_KEYS)
            .agg(F.min(first).alias("best")).select(*DEFINITION_KEYS, "best.*"))
    return change_candidates(best)


def change_candidates(changes: DataFrame) -> DataFrame:
    """Dated changes as state candidates (``source_rank`` 0 ranks them above stored rows)."""
    return (changes.where(F.col("changed_at").isNotNull())
            .select(*DEFINITIONS.columns, "change", F.lit(0).alias("source_rank")))


def stored_candidates(prior: DataFrame) -> DataFrame:
    """Stored state rows as candidates: no change type, ranked below any change."""
    return prior.select(*DEFINITIONS.columns, F.lit(None).cast("string").alias("change"),
                        F.lit(1).alias("source_rank"))


def definition_state(changes: DataFrame, prior: DataFrame | None = None,
                     vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Current state of each definition: the latest dated change, merged with stored state.

    Undated changes are dropped.  A stored row with no ``changed_at`` loses to any
    change; keys with only a stored row keep it unchanged.  Deleted definitions
    stay, and a later update undeletes.
    """
    cand = change_candidates(changes)
    if prior is not None:
        cand = cand.unionByName(stored_candidates(prior))
    return latest_per_key(cand, vocab)


def definition_history(changes: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Every distinct dated change of a definition with its validity interval.

    Within a definition the rows run by time; changes at the same instant run in
    the reverse of the state preference, so the last row is the current state.
    """
    distinct = changes.where(F.col("changed_at").isNotNull()).distinct()
    w = Window.partitionBy(*DEFINITION_KEYS).orderBy(
        F.col("changed_at").asc(), change_rank(vocab).desc(), F.col("title").desc_nulls_first(),
        F.col("active").desc_nulls_first())
    return distinct.select(
        "analyticskey", "processid", F.row_number().over(w).cast("int").alias("seq"), "change",
        "title", "active", "deleted", F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to"),
    )


def workflow_lookup(report: DataFrame, **equals) -> DataFrame:
    """Rows of a stored report whose columns equal the given values (pushed to the scan)."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return report.where(cond)


def active_definitions_per_tenant(state: DataFrame) -> DataFrame:
    """Definitions per tenant: all, active and not deleted, and deleted."""
    return state.groupBy("analyticskey").agg(
        F.count(F.lit(1)).alias("definitions"),
        F.count_if(F.col("active") & ~F.col("deleted")).alias("active"),
        F.count_if(F.col("deleted")).alias("deleted"),
    )


def process_average_duration(daily: DataFrame) -> DataFrame:
    """Process totals over all days per version, with average completion time."""
    return (daily.groupBy("analyticskey", "processid", "processversionid").agg(
        F.sum("totalstarted").alias("started"), F.sum("totalcompleted").alias("completed"),
        F.sum("totalremoved").alias("removed"), F.sum("totalduration").alias("duration"))
        .withColumn("avg_duration", F.when(F.col("completed") != 0,
                                           F.col("duration") / F.col("completed"))))


def task_bottlenecks(daily: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` tasks of each version by average duration."""
    totals = (daily.groupBy("analyticskey", "processversionid", "taskid", "name")
              .agg(F.sum("total").alias("total"), F.sum("totalduration").alias("duration"))
              .withColumn("avg_duration", F.col("duration") / F.col("total")))
    w = Window.partitionBy("analyticskey", "processversionid").orderBy(
        F.desc("avg_duration"), F.asc("taskid"), F.col("name").asc_nulls_last())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("analyticskey", "processversionid", F.col("rank").cast("int"), "taskid",
                    "name", "total", "avg_duration"))


def open_instances_daily(daily: DataFrame) -> DataFrame:
    """Running balance of started minus completed minus removed instances per version."""
    w = (Window.partitionBy("analyticskey", "processid", "processversionid").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "analyticskey", "date", "processid", "processversionid",
        F.sum(F.col("totalstarted") - F.col("totalcompleted") - F.col("totalremoved"))
        .over(w).cast("bigint").alias("open"),
    )
