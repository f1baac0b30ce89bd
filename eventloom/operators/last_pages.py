"""The page each person viewed last before submitting a form: an as-of join without pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import java_trim
from eventloom.operators.events import form_events
from eventloom.operators.visits import chunked
from eventloom.schemas import DEFAULT_VOCABULARY, Vocabulary

PERSON = ["analyticskey", "userid"]


def pages_before_submit(events: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """submits per (tenant, form, page), the page being the latest one at or before the submit.

    Views and submits of a person are put in one order of time, and each submit takes the last
    page before it.  This happens per hour, so that one very active person is spread over
    many tasks; submits without a page in their own hour take the last one of the hours
    before, however long ago.  At equal times the smaller page counts.  ``page`` is null for
    submits without any earlier view; submits without a user are left out.
    """
    url = java_trim(F.col("context")[vocab.url_key])
    views = (events.where((F.col("applicationid") == vocab.pages_app) & url.isNotNull()
                          & F.col("analyticskey").isNotNull() & F.col("userid").isNotNull())
             .groupBy(*PERSON, "createdate").agg(F.min(url).alias("page"))
             .select(*PERSON, "createdate", "page", F.lit(None).cast("bigint").alias("formid"),
                     F.lit(0).cast("bigint").alias("submits")))
    submits = (form_events(events, vocab)
               .where((F.col("eventid") == vocab.form_submit) & F.col("userid").isNotNull())
               .groupBy(*PERSON, "createdate", "formid").agg(F.count("*").alias("submits"))
               .select(*PERSON, "createdate", F.lit(None).cast("string").alias("page"), "formid", "submits"))
    rows = chunked(views.unionByName(submits), "createdate")

    # A view at the very time of a submit comes first.
    hour = Window.partitionBy(*PERSON, "_chunk").orderBy("createdate", F.col("formid").asc_nulls_first())
    placed = rows.select(*PERSON, "_chunk", "formid", "submits", F.last("page", True).over(hour).alias("page"))
    before = (Window.partitionBy(*PERSON).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (rows.groupBy(*PERSON, "_chunk")
               .agg(F.max_by("page", F.when(F.col("page").isNotNull(), F.col("createdate"))).alias("page"))
               .select(*PERSON, "_chunk", F.last("page", True).over(before).alias("earlier")))
    return (placed.where("formid is not null").join(earlier, [*PERSON, "_chunk"])
            .groupBy("analyticskey", "formid", F.coalesce("page", "earlier").alias("page"))
            .agg(F.sum("submits").alias("submits")))
