"""Whether people come back: weekly cohorts of each site's visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import utc_date

COHORT = ["analyticskey", "cohort_week"]


def visitor_cohorts(events: DataFrame) -> DataFrame:
    """people, returned, share per tenant, week of first contact and weeks since then.

    A person is a user id within a tenant; weeks begin on Monday in UTC.  Every cohort has a
    row for each week up to the newest one of the log, also where nobody came back.
    """
    week = F.trunc(utc_date(F.col("createdate")), "week")
    newest = events.agg(F.max("createdate").alias("createdate")).select(week).first()[0]
    seen = (events.where("analyticskey is not null and userid is not null")
            .select("analyticskey", "userid", week.alias("week")).distinct())
    person = Window.partitionBy("analyticskey", "userid")
    weeks = seen.withColumn("cohort_week", F.min("week").over(person))
    active = (weeks.groupBy(*COHORT, F.expr("cast(datediff(week, cohort_week) / 7 as int)").alias("weeks_later"))
              .agg(F.count("*").alias("returned")))
    # The first week's row also stands for all later weeks, which may have no row of their own.
    last = (F.datediff(F.lit(newest).cast("date"), "cohort_week") / 7).cast("int")
    own = F.struct("weeks_later", "returned")
    empty = F.transform(F.sequence(F.lit(0), last), lambda w: F.struct(
        w.alias("weeks_later"), F.lit(0).cast("bigint").alias("returned")))
    rows = active.select(*COHORT, F.explode(F.when(
        F.col("weeks_later") == 0, F.concat(F.array(own), empty)).otherwise(F.array(own))).alias("r"))
    return (rows.groupBy(*COHORT, "r.weeks_later").agg(F.sum("r.returned").alias("returned"))
            # Nobody can return before the first week, in which the whole cohort was there.
            .withColumn("people", F.max("returned").over(Window.partitionBy(*COHORT)))
            .select(*COHORT, "weeks_later", "people", "returned",
                    (F.col("returned") / F.col("people")).alias("share")))
