"""Daily form metrics per (tenant, form, day): the funnel of views, starts and submits.

All metrics but conversion time come from one aggregate at the grain
(tenant, form, user, day), so a full report scans the log once for them and
every later step works on pre-aggregated rows.  The user in that grain is the
payload's ``userId``; conversion time identifies users by the ``userid`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import as_date, as_instant, utc_date, whole_seconds
from eventloom.operators.events import Instant, is_new
from eventloom.schemas import DEFAULT_VOCABULARY, FORM_DAILY, Vocabulary

FORM_KEYS = ["analyticskey", "formid", "date"]
USER_KEYS = ["analyticskey", "formid", "user_id"]


def daily_activity(fe: DataFrame, cutoff: Instant = None,
                   vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One row per (tenant, form, user, day) of typed form events.

    ``sessions`` and ``converted`` count events after the cutoff; ``first_view``
    and ``first_start`` are the day's earliest view and start of any time;
    ``submitted`` says whether the day holds a submit.  Events without a user
    form the null-user group, which only the event counts use.
    """
    eid, new = F.col("eventid"), is_new(cutoff)
    return fe.groupBy(*USER_KEYS, "date").agg(
        F.count_if((eid == vocab.form_view) & new).alias("sessions"),
        F.count_if((eid == vocab.form_submit) & new).alias("converted"),
        F.min(F.when(eid == vocab.form_view, F.col("createdate"))).alias("first_view"),
        F.min(F.when(eid == vocab.started_filling, F.col("createdate"))).alias("first_start"),
        F.bool_or(eid == vocab.form_submit).alias("submitted"),
    )


def combine_activity(parts: DataFrame) -> DataFrame:
    """Merge partial activity rows (for example one set per stream batch) into one per key."""
    return parts.groupBy(*USER_KEYS, "date").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("converted").alias("converted"),
        F.min("first_view").alias("first_view"),
        F.min("first_start").alias("first_start"),
        F.bool_or("submitted").alias("submitted"),
    )


def _event_counts(fe: DataFrame, eventid: str, cutoff: Instant, measure: str) -> DataFrame:
    """Events of one type after the cutoff per (tenant, form, day).

    Type and cutoff are plain filters, so Parquet skips what it can before the scan.
    """
    rows = fe.where((F.col("eventid") == eventid) & is_new(cutoff))
    return rows.groupBy(*FORM_KEYS).agg(F.count(F.lit(1)).alias(measure))


def form_sessions(fe: DataFrame, cutoff: Instant = None,
                  vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """sessions: number of views after the cutoff per (tenant, form, day)."""
    return _event_counts(fe, vocab.form_view, cutoff, "sessions")


def form_conversions(fe: DataFrame, cutoff: Instant = None,
                     vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """converted: number of submits after the cutoff, resubmits included."""
    return _event_counts(fe, vocab.form_submit, cutoff, "converted")


def _first_seen(activity: DataFrame, first: str, measure: str, cutoff: Instant,
                scope: str) -> DataFrame:
    """Users whose first event of a kind falls after the cutoff, counted on that day.

    A user with an earlier event of the kind at or before the cutoff is hidden:
    within the tenant (scope 'tenant'), or in any tenant (scope 'global', which
    matches history on form and user only).  The earliest event of all time is
    after the cutoff exactly when no old event exists, so no join is needed.
    """
    firsts = (activity.where(F.col("user_id").isNotNull())
              .groupBy(*USER_KEYS).agg(F.min(first).alias("first_at"))
              .where(F.col("first_at").isNotNull()))
    if scope == "global":
        firsts = firsts.withColumn(
            "seen_at", F.min("first_at").over(Window.partitionBy("formid", "user_id")))
    elif scope == "tenant":
        firsts = firsts.withColumn("seen_at", F.col("first_at"))
    else:
        raise ValueError(f"scope must be 'tenant' or 'global', not {scope!r}")
    cut = F.lit(True) if cutoff is None else F.col("seen_at") > as_instant(cutoff)
    return (firsts.where(cut)
            .groupBy("analyticskey", "formid", utc_date(F.col("first_at")).alias("date"))
            .agg(F.count(F.lit(1)).alias(measure)))


def form_views(fe: DataFrame, cutoff: Instant = None, scope: str = "tenant",
               vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """views: users whose first ever view of the form falls after the cutoff, by that day."""
    return _first_seen(daily_activity(fe, cutoff, vocab), "first_view", "views", cutoff, scope)


def form_started(fe: DataFrame, cutoff: Instant = None, scope: str = "tenant",
                 vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """started: the same first-seen count for starts of filling."""
    return _first_seen(daily_activity(fe, cutoff, vocab), "first_start", "started", cutoff,
                       scope)


SESSION_KEYS = ["analyticskey", "userid", "formid", "form_transaction", "session_id"]


def session_partials(fe: DataFrame, cutoff: Instant = None,
                     vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per session: earliest view (any time) and latest new submit, in whole seconds.

    The rows are mergeable (min, max, max), so partials of separate batches combine
    with ``combine_sessions``.
    """
    eid = F.col("eventid")
    sub = (eid == vocab.form_submit) & is_new(cutoff)
    return (
        fe.where((eid == vocab.form_view) | sub)
        .where(F.col("userid").isNotNull() & F.col("form_transaction").isNotNull()
               & F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEYS).agg(
            F.min(F.when(eid == vocab.form_view, whole_seconds(F.col("createdate"))))
            .alias("view_s"),
            F.max(F.when(sub, whole_seconds(F.col("createdate")))).alias("submit_s"),
            F.max(F.when(sub, F.col("createdate"))).alias("submit_at"),
        )
    )


def combine_sessions(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SESSION_KEYS).agg(F.min("view_s").alias("view_s"),
                                            F.max("submit_s").alias("submit_s"),
                                            F.max("submit_at").alias("submit_at"))


def transactions_from_sessions(per_session: DataFrame) -> DataFrame:
    """Largest view-to-submit seconds and latest paired submit per transaction."""
    paired = per_session.where(F.col("view_s").isNotNull() & F.col("submit_s").isNotNull())
    return paired.groupBy(*SESSION_KEYS[:-1]).agg(
        F.max(F.col("submit_s") - F.col("view_s")).alias("seconds"),
        F.max("submit_at").alias("submit_at"),
    )


def transaction_times(fe: DataFrame, cutoff: Instant = None,
                      vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Seconds from view to submit per (tenant, userid, form, transaction).

    The definition pairs every new submit with every view of any time in the same
    session and keeps, per transaction, the largest submit-minus-view difference
    in whole seconds, dated by the latest paired submit.  Per session the largest
    difference is the latest new submit minus the earliest view, so two
    aggregates replace the many-to-many join.  Differences may be negative.
    """
    return transactions_from_sessions(session_partials(fe, cutoff, vocab))


def conversion_time_from_sessions(per_session: DataFrame) -> DataFrame:
    tx = transactions_from_sessions(per_session)
    return (tx.groupBy("analyticskey", "formid", utc_date(F.col("submit_at")).alias("date"))
            .agg(F.sum("seconds").cast("bigint").alias("convertedtotaltime")))


def form_conversion_time(fe: DataFrame, cutoff: Instant = None,
                         vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """convertedtotaltime: transaction seconds summed per (tenant, form, day of last submit)."""
    return conversion_time_from_sessions(session_partials(fe, cutoff, vocab))


def _dropoffs(activity: DataFrame, today) -> DataFrame:
    """Per past day without a submit, users who have no event on or after ``today``."""
    day = as_date(today)
    per_user = Window.partitionBy(*USER_KEYS)
    return (
        activity.where(F.col("user_id").isNotNull())
        .withColumn("last_day", F.max("date").over(per_user))
        .where((F.col("last_day") < day) & ~F.col("submitted"))
        .groupBy("analyticskey", "formid", F.date_add(F.col("date"), 1).alias("date"))
        .agg(F.count(F.lit(1)).alias("dropoffs"))
    )


def form_dropoffs(fe: DataFrame, today, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """dropoffs: users active on a past day without submitting that day, who are not
    active on or after ``today``; booked on the day after.  Any form event counts."""
    return _dropoffs(daily_activity(fe, None, vocab), today)


_METRICS = ["views", "sessions", "started", "converted", "convertedtotaltime", "dropoffs"]


def _padded(df: DataFrame, present: list[str]) -> DataFrame:
    return df.select(*FORM_KEYS, *[(F.col(m) if m in present else F.lit(0)).cast("bigint").alias(m)
                                   for m in _METRICS])


def form_daily(fe: DataFrame, cutoff: Instant = None, today=None, scope: str = "tenant",
               vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The daily form report: the six metrics on every key any of them has, 0 elsewhere.

    ``today`` (the drop-off day) defaults to the cutoff's date.
    """
    if today is None:
        if cutoff is None:
            raise ValueError("form_daily needs `today` when there is no cutoff")
        today = str(cutoff)[:10]
    return form_daily_from_parts(daily_activity(fe, cutoff, vocab),
                                 session_partials(fe, cutoff, vocab), cutoff, today, scope)


def form_daily_from_parts(activity: DataFrame, sessions: DataFrame, cutoff: Instant, today,
                          scope: str = "tenant") -> DataFrame:
    """form_daily from the per-(tenant, form, user, day) activity and per-session rows.

    One window over each user's activity rows gives every row the user's first
    view, first start and last active day, so a single projection yields the
    row's views, starts, sessions, conversions and drop-offs (the drop-off booked
    on the next day).  With conversion time, that is two branches, summed per key
    in one final aggregate instead of five joins.
    """
    per_user = Window.partitionBy(*USER_KEYS)
    has_user = F.col("user_id").isNotNull()
    a = (activity.withColumn("_user_view", F.min("first_view").over(per_user))
         .withColumn("_user_start", F.min("first_start").over(per_user))
         .withColumn("_last_day", F.max("date").over(per_user)))
    if scope == "global":
        across = Window.partitionBy("formid", "user_id")
        a = (a.withColumn("_seen_view", F.min("_user_view").over(across))
             .withColumn("_seen_start", F.min("_user_start").over(across)))
    elif scope == "tenant":
        a = a.withColumn("_seen_view", F.col("_user_view")).withColumn("_seen_start",
                                                                       F.col("_user_start"))
    else:
        raise ValueError(f"scope must be 'tenant' or 'global', not {scope!r}")

    def after_cut(col: str):
        return F.lit(True) if cutoff is None else F.col(col) > as_instant(cutoff)

    first_view = has_user & (F.col("first_view") == F.col("_user_view")) & after_cut("_seen_view")
    first_start = (has_user & (F.col("first_start") == F.col("_user_start"))
                   & after_cut("_seen_start"))
    dropped = has_user & (F.col("_last_day") < as_date(today)) & ~F.col("submitted")
    zero = F.lit(0).cast("bigint")
    same_day = F.struct(F.col("date").alias("date"),
                        F.coalesce(first_view, F.lit(False)).cast("bigint").alias("views"),
                        F.col("sessions").cast("bigint").alias("sessions"),
                        F.coalesce(first_start, F.lit(False)).cast("bigint").alias("started"),
                        F.col("converted").cast("bigint").alias("converted"),
                        zero.alias("convertedtotaltime"), zero.alias("dropoffs"))
    next_day = F.struct(F.date_add(F.col("date"), 1).alias("date"), zero.alias("views"),
                        zero.alias("sessions"), zero.alias("started"), zero.alias("converted"),
                        zero.alias("convertedtotaltime"), F.lit(1).cast("bigint").alias("dropoffs"))
    rows = (a.select("analyticskey", "formid",
                     F.explode(F.when(F.coalesce(dropped, F.lit(False)),
                                      F.array(same_day, next_day))
                               .otherwise(F.array(same_day))).alias("m"))
            .select("analyticskey", "formid", "m.*")
            .where((F.col("views") + F.col("sessions") + F.col("started") + F.col("converted")
                    + F.col("dropoffs")) > 0))
    union = rows.unionByName(_padded(conversion_time_from_sessions(sessions),
                                     ["convertedtotaltime"]))
    return (union.groupBy(*FORM_KEYS).agg(*[F.sum(m).cast("bigint").alias(m) for m in _METRICS])
            .select(*FORM_DAILY.columns))


def user_form_journey(fe: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Each user's first view, first start and first submit of each form, and submit count."""
    eid, ts = F.col("eventid"), F.col("createdate")
    return fe.where(F.col("user_id").isNotNull()).groupBy(*USER_KEYS).agg(
        F.min(F.when(eid == vocab.form_view, ts)).alias("first_view_at"),
        F.min(F.when(eid == vocab.started_filling, ts)).alias("first_start_at"),
        F.min(F.when(eid == vocab.form_submit, ts)).alias("first_submit_at"),
        F.count_if(eid == vocab.form_submit).alias("submits"),
    )


def form_resubmits(fe: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Transactions submitted more than once: submits, first and last time, distinct days."""
    subs = fe.where((F.col("eventid") == vocab.form_submit)
                    & F.col("form_transaction").isNotNull())
    return (subs.groupBy("analyticskey", "formid", "form_transaction").agg(
        F.count(F.lit(1)).alias("submits"),
        F.min("createdate").alias("first_submit_at"),
        F.max("createdate").alias("last_submit_at"),
        F.count_distinct("date").alias("days"),
    ).where(F.col("submits") > 1))
