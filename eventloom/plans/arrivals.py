"""Form figures as they were known on each day, kept up to date one arrival day at a time.

Events arrive late, so a day's figures keep changing.  The log is stored by the day its
rows reached the collector.  A run counts only the arrival days that no run has counted
yet, and adding up those counts gives the figures as they stood on any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.operators.events import form_events
from eventloom.schemas import DEFAULT_VOCABULARY, EVENT_SCHEMA, Vocabulary
from eventloom.session import path_exists
from eventloom.sources.sinks import gather_folders

FIGURE_KEYS = ["analyticskey", "formid", "date"]
_COUNTS = ("analyticskey string, formid bigint, date date, sessions bigint, converted bigint, "
           "known_on date")


def store_by_arrival_day(events: DataFrame, target: str) -> None:
    """Write the log with one folder per arrival day, ``known_on``.

    Days present in ``events`` are replaced, so a day is stored when it is over.  Rows whose
    arrival bucket does not begin with a date are left out.
    """
    written = F.substring("partitionkey", 1, 10)
    day = F.when(written.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), written.try_cast("date"))
    (gather_folders(events.withColumn("known_on", day).where("known_on is not null"), ["known_on"])
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("known_on").parquet(target))


def count_new_arrivals(spark: SparkSession, arrivals: str, figures: str,
                       vocab: Vocabulary = DEFAULT_VOCABULARY) -> list:
    """Count the form views and submits of arrival days not counted yet; return these days.

    Each day is a single small file that appears as a whole, so a run that was stopped is
    simply repeated.  Days without form events leave a row without a form.
    """
    log = spark.read.schema(f"{EVENT_SCHEMA.toDDL()}, known_on date").parquet(arrivals)
    days = log.select("known_on").distinct()
    if path_exists(spark, figures):
        done = spark.read.schema(_COUNTS).parquet(figures).select("known_on").distinct()
        days = days.join(done, "known_on", "left_anti")
    new = sorted(r[0] for r in days.collect())
    if not new:
        return []
    events = form_events(log.where(F.col("known_on").isin(new)), vocab, keep=("known_on",))
    views, submits = F.col("eventid") == vocab.form_view, F.col("eventid") == vocab.form_submit
    counts = (events.where(views | submits).groupBy(*FIGURE_KEYS, "known_on")
              .agg(F.count_if(views).alias("sessions"), F.count_if(submits).alias("converted")))
    marks = spark.createDataFrame([(None, None, None, 0, 0, d) for d in new], _COUNTS)
    (marks.unionByName(counts).repartition("known_on").write.mode("append").partitionBy("known_on")
     .parquet(figures))
    return new


def figures_as_known(spark: SparkSession, figures: str) -> DataFrame:
    """sessions, converted per (tenant, form, day) as known after each day that changed them."""
    upto = (Window.partitionBy(*FIGURE_KEYS).orderBy("known_on")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spark.read.schema(_COUNTS).parquet(figures).where("formid is not null")
            .select(*FIGURE_KEYS, "known_on", F.sum("sessions").over(upto).alias("sessions"),
                    F.sum("converted").over(upto).alias("converted")))
