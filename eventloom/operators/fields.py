"""Daily field metrics per (tenant, form, field, day): interactions, time and refills.

Field names are taken exactly as written; 'Email', 'email' and 'comments ' are
three fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import exact_total
from eventloom.operators.events import Instant, is_new
from eventloom.operators.forms import FORM_KEYS, form_conversions
from eventloom.schemas import DEFAULT_VOCABULARY, FIELD_DAILY, Vocabulary

FIELD_KEYS = ["analyticskey", "formid", "field", "date"]


def blur_partials(fe: DataFrame, cutoff: Instant = None,
                  vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per (tenant, form, field, day): new blurs and the exact decimal sum of their times."""
    blurs = fe.where((F.col("eventid") == vocab.field_blur) & is_new(cutoff)
                     & F.col("field_name").isNotNull())
    return blurs.groupBy("analyticskey", "formid", F.col("field_name").alias("field"), "date").agg(
        F.count(F.lit(1)).alias("interactions"),
        exact_total(F.col("interaction_time")).alias("time_sum"),
    )


def combine_blurs(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*FIELD_KEYS).agg(F.sum("interactions").alias("interactions"),
                                          exact_total(F.col("time_sum")).alias("time_sum"))


def interactions_from_blurs(blurs: DataFrame) -> DataFrame:
    return blurs.select(*FIELD_KEYS, "interactions",
                        F.col("time_sum").cast("double").alias("totaltime"))


def field_interactions(fe: DataFrame, cutoff: Instant = None,
                       vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """interactions: new blurs of a named field; totaltime: their interaction times.

    Times are summed as decimals and only then turned into a double, so the total
    does not depend on partitioning or row order.  A missing time adds 0.
    """
    return interactions_from_blurs(blur_partials(fe, cutoff, vocab))


def field_refills(fe: DataFrame, cutoff: Instant = None,
                  vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """refilled: a field's new blurs minus its form's new submits on the same day.

    Only keys whose form has submits that day get a row; values may be negative.
    """
    inter = field_interactions(fe, cutoff, vocab)
    conv = form_conversions(fe, cutoff, vocab)
    return (inter.join(conv, FORM_KEYS, "inner")
            .select(*FIELD_KEYS, (F.col("interactions") - F.col("converted")).alias("refilled")))


def field_daily(fe: DataFrame, cutoff: Instant = None,
                vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The daily field report: interactions, time and refills; empty and dropoffs stay 0."""
    return field_daily_from_parts(field_interactions(fe, cutoff, vocab),
                                  form_conversions(fe, cutoff, vocab))


def field_daily_from_parts(interactions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Refills are interactions minus the form's submits where the form has submits that
    day, else 0: one left join of the field rows to the per-form counts."""
    return interactions.join(conversions, FORM_KEYS, "left").select(
        *FIELD_KEYS, "interactions", "totaltime",
        F.lit(0).cast("bigint").alias("empty"),
        F.coalesce(F.col("interactions") - F.col("converted"), F.lit(0)).cast("bigint")
        .alias("refilled"),
        F.lit(0).cast("bigint").alias("dropoffs"),
    ).select(*FIELD_DAILY.columns)


def field_empty(fe: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """empty: FIELD_EMPTY events of a named field per (tenant, form, field, day), all times."""
    return (fe.where((F.col("eventid") == vocab.field_empty) & F.col("field_name").isNotNull())
            .groupBy("analyticskey", "formid", F.col("field_name").alias("field"), "date")
            .agg(F.count(F.lit(1)).alias("empty")))


def form_validation_errors(fe: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """errors: FIELD_VALIDATION_ERROR events of a named field per (tenant, form, field, day)."""
    return (fe.where((F.col("eventid") == vocab.field_validation_error)
                     & F.col("field_name").isNotNull())
            .groupBy("analyticskey", "formid", F.col("field_name").alias("field"), "date")
            .agg(F.count(F.lit(1)).alias("errors")))


def field_dropoffs(fe: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """dropoffs: transactions left without a submit, booked on the last field they touched.

    A transaction is (tenant, form, user, formTransaction).  When it never holds
    a FORM_SUBMIT, its latest event that names a field (ties to the greater field
    name) marks where the user left; it counts on that event's day.
    """
    keys = ["analyticskey", "formid", "user_id", "form_transaction"]
    units = (
        fe.where(F.col("user_id").isNotNull() & F.col("form_transaction").isNotNull())
        .groupBy(*keys).agg(
            F.bool_or(F.col("eventid") == vocab.form_submit).alias("submitted"),
            F.max_by(F.struct("field_name", "date"),
                     F.when(F.col("field_name").isNotNull(),
                            F.struct("createdate", "field_name"))).alias("last"),
        )
        .where(~F.col("submitted") & F.col("last.field_name").isNotNull())
    )
    return (units.groupBy("analyticskey", "formid", F.col("last.field_name").alias("field"),
                          F.col("last.date").alias("date"))
            .agg(F.count(F.lit(1)).alias("dropoffs")))


def form_field_funnel(fe: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """reached, submitted: users per (tenant, form, day) and field, and those who submitted that day.

    The row with a null field counts the users of the form as a whole.  Each user's fields
    of a day are gathered first, so both levels and the submits come from one pass.
    """
    reaching = (vocab.started_filling, vocab.field_focus, vocab.field_blur, vocab.field_empty,
                vocab.field_validation_error)
    field = F.when(F.col("eventid").isin(*reaching), F.col("field_name"))
    users = (fe.where("user_id is not null").groupBy("analyticskey", "formid", "date", "user_id")
             .agg(F.collect_set(field).alias("fields"),
                  F.bool_or(F.col("eventid") == vocab.form_submit).alias("submits")))
    whole = F.array(F.lit(None).cast("string"))
    return (users.select("analyticskey", "formid", "date", "submits",
                         F.explode(F.concat(whole, "fields")).alias("field"))
            .groupBy("analyticskey", "formid", "date", "field")
            .agg(F.count("*").alias("reached"), F.count_if("submits").alias("submitted")))


def field_average_time(fe: DataFrame, cutoff: Instant = None,
                       vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Interactions and time of each field over the whole period, with their average.

    Summing the blurs directly at this grain equals summing the daily rows, and
    keeps the decimal sum exact.
    """
    blurs = fe.where((F.col("eventid") == vocab.field_blur) & is_new(cutoff)
                     & F.col("field_name").isNotNull())
    return (blurs.groupBy("analyticskey", "formid", F.col("field_name").alias("field"))
            .agg(F.count(F.lit(1)).alias("interactions"),
                 exact_total(F.col("interaction_time")).cast("double").alias("totaltime"))
            .withColumn("avg_time", F.col("totaltime") / F.col("interactions")))


def slowest_fields(averages: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` fields of each form by total time, ties to the smaller field name."""
    w = Window.partitionBy("analyticskey", "formid").orderBy(F.desc("totaltime"),
                                                             F.asc("field"))
    return (averages.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("analyticskey", "formid", F.col("rank").cast("int"), "field", "totaltime",
                    "interactions"))
