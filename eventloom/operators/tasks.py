"""The log of single workflow tasks: what waits, since when, and who holds it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import utc_date

TASK_KEYS = ["analyticskey", "processversionid", "taskid"]


def task_intervals(task_log: DataFrame) -> DataFrame:
    """Each created task with its keys, ``start`` and ``end`` (null while it is open).

    The earliest creation counts, ties to the smaller message, and the earliest completion
    or removal.  Tasks without a creation are left out; resent messages change nothing.
    """
    begun = F.when(F.col("eventid") == "TASK_CREATE", F.struct("createdate", "messageid", *TASK_KEYS))
    ended = F.when(F.col("eventid").isin("TASK_COMPLETE", "TASK_REMOVE"), F.col("createdate"))
    return (task_log.groupBy("tasktokenid").agg(F.min(begun).alias("begun"), F.min(ended).alias("end"))
            .where("begun is not null")
            .select("tasktokenid", *[f"begun.{k}" for k in TASK_KEYS],
                    F.col("begun.createdate").alias("start"), "end"))


def task_backlog_daily(task_log: DataFrame) -> DataFrame:
    """open, oldest_seconds: tasks waiting at the end of each day and the wait of the oldest.

    One row per (tenant, version, task, day) with open tasks, for all days of the log.  The
    number is a running balance of starts and ends.  The oldest task changes only where
    the tasks before it have ended, so each day is written once, however many tasks span it.
    """
    newest = task_log.agg(F.max(utc_date(F.col("createdate")))).first()[0]
    days = task_intervals(task_log).select(
        *TASK_KEYS, "start", utc_date(F.col("start")).alias("first"),
        F.coalesce(utc_date(F.col("end")), F.date_add(F.lit(newest).cast("date"), 1)).alias("gone"))
    spans = (days.where("gone > first").groupBy(*TASK_KEYS, "first", "gone")
             .agg(F.count("*").alias("n"), F.min("start").alias("start")))
    earlier = (Window.partitionBy(*TASK_KEYS).orderBy("start", "gone")
               .rowsBetween(Window.unboundedPreceding, -1))
    oldest = (spans.withColumn("from", F.greatest("first", F.max("gone").over(earlier)))
              .where(F.col("from") < F.col("gone"))
              .select(*TASK_KEYS, F.explode(F.sequence("from", F.date_sub("gone", 1))).alias("date"),
                      "start", F.lit(0).cast("bigint").alias("change")))
    moves = spans.select(*TASK_KEYS, F.explode(F.array(
        F.struct(F.col("first").alias("date"), F.col("n").alias("change")),
        F.struct(F.col("gone").alias("date"), (-F.col("n")).alias("change")))).alias("m")).select(
        *TASK_KEYS, "m.date", F.lit(None).cast("timestamp").alias("start"), "m.change")
    upto = (Window.partitionBy(*TASK_KEYS).orderBy("date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    midnight = (F.unix_date("date").cast("bigint") + 1) * 86_400_000_000
    return (oldest.unionByName(moves).groupBy(*TASK_KEYS, "date")
            .agg(F.sum("change").alias("change"), F.min("start").alias("start"))
            .withColumn("open", F.sum("change").over(upto)).where("start is not null")
            .select(*TASK_KEYS, "date", "open",
                    F.floor((midnight - F.unix_micros("start")) / 1_000_000).alias("oldest_seconds")))


def task_holds(task_log: DataFrame) -> DataFrame:
    """Every time a person held a task: ``since``, ``until``, ``next_assignee`` and how it ended.

    A hold lasts until the task's next assignment, else until its completion or removal, else
    until the newest message of the log.  Assignments without a person, and those at or
    after the task's end, start none.  Resent messages change nothing.
    """
    newest = task_log.agg(F.max(F.unix_micros("createdate"))).first()[0]
    ending = F.when(F.col("eventid").isin("TASK_COMPLETE", "TASK_REMOVE"),
                    F.struct("createdate", (F.col("eventid") != "TASK_COMPLETE").alias("removed")))
    task = Window.partitionBy("tasktokenid")
    order = task.orderBy("createdate", "messageid")
    return (task_log.dropDuplicates(["messageid"]).withColumn("ending", F.min(ending).over(task))
            .where("eventid = 'TASK_ASSIGN' and assigneeid is not null")
            .where("ending is null or createdate < ending.createdate")
            .withColumns({"next": F.lead("createdate").over(order),
                          "next_assignee": F.lead("assigneeid").over(order)})
            .select("analyticskey", "assigneeid", "tasktokenid", F.col("createdate").alias("since"),
                    F.coalesce("next", "ending.createdate", F.timestamp_micros(F.lit(newest).cast("bigint")))
                    .alias("until"), "next_assignee",
                    F.expr("next is null and ending is null").alias("still_held"),
                    F.expr("next is null and ending is not null and not ending.removed").alias("completed")))


def assignee_workload(task_log: DataFrame) -> DataFrame:
    """tasks, completed, passed_on, still_held and held_seconds per tenant and person."""
    micros = F.unix_micros("until") - F.unix_micros("since")
    # Holds are added up per task first, so that distinct tasks are counted without expanding the rows.
    each = (task_holds(task_log).groupBy("analyticskey", "assigneeid", "tasktokenid")
            .agg(F.count_if("completed").alias("completed"),
                 F.count_if(F.col("next_assignee") != F.col("assigneeid")).alias("passed_on"),
                 F.count_if("still_held").alias("still_held"), F.sum(micros).alias("micros")))
    return (each.groupBy("analyticskey", "assigneeid")
            .agg(F.count("*").alias("tasks"), F.sum("completed").alias("completed"),
                 F.sum("passed_on").alias("passed_on"), F.sum("still_held").alias("still_held"),
                 F.floor(F.sum("micros") / 1_000_000).alias("held_seconds")))
