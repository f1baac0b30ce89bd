"""People who left a form unfinished, kept current while events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions import parse_long, utc_date
from eventloom.schemas import DEFAULT_VOCABULARY, Vocabulary

PERSON = ["analyticskey", "formid", "user_id"]


def form_activity(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Each person's latest event of a form, and whether they submitted on its day.

    All other events share a row without keys, so that the newest event of any
    application tells which day it is.  Works on a stream and on a table.
    """
    ep, at = F.col("eventproperties"), F.col("createdate")
    formid, user = parse_long(ep[vocab.form_id_key]), parse_long(ep[vocab.user_id_key])
    person = F.when((F.col("applicationid") == vocab.forms_app) & F.col("analyticskey").isNotNull()
                    & formid.isNotNull() & user.isNotNull(),
                    F.struct("analyticskey", formid.alias("formid"), user.alias("user_id")))
    day = F.struct(utc_date(at).alias("date"),
                   F.coalesce(F.col("eventid") == vocab.form_submit, F.lit(False)).alias("submitted"))
    return (events.select(person.alias("person"), at, day.alias("day"))
            .groupBy(*[F.col("person")[k].alias(k) for k in PERSON])
            .agg(F.max("createdate").alias("last_active_at"), F.max("day").alias("last_day")))


def abandoned_forms(people: DataFrame) -> DataFrame:
    """last_active_at, idle_days of people who left a form on a day before today, unsubmitted.

    ``people`` are the current rows of ``form_activity``.  People who return or submit
    leave the list, and all idle days follow the newest event.
    """
    today = people.select(F.max(utc_date(F.col("last_active_at"))).alias("today"))
    return (people.where("formid is not null").crossJoin(F.broadcast(today))
            .where("last_day.date < today and not last_day.submitted")
            .select(*PERSON, "last_active_at", F.date_diff("today", "last_day.date").alias("idle_days")))
