"""Predictive reports: submit propensity, view forecasts, task duration estimates, and
volume anomalies.  Features and baselines are DataFrame aggregates and window
functions; the one learned model is Spark ML's distributed logistic regression.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import as_instant, utc_date
from eventloom.schemas import DEFAULT_VOCABULARY, Vocabulary

UNIT_KEYS = ["analyticskey", "formid", "user_id", "form_transaction"]

# Form event types counted as features, one column each.
_FEATURE_TYPES = ("FORM_VIEW", "FIELD_STARTED_FILLING", "FIELD_BLUR", "FIELD_FOCUS",
                  "FIELD_EMPTY", "FIELD_LOADED", "FIELD_VALIDATION_ERROR", "FORM_PAGE_SHOW",
                  "FORM_PAGE_HIDE", "FORM_VALIDATION_ERROR")


def transaction_features(fe: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One row per form transaction (tenant, form, user, formTransaction) with its label
    and features built only from the events before its first submit."""
    eid = F.col("eventid")
    units = fe.where(F.col("user_id").isNotNull() & F.col("form_transaction").isNotNull())
    # Per-unit bounds come from a partial aggregate joined back, not a window, so one
    # very large transaction is pre-aggregated and its join can be split for skew.
    bounds = units.groupBy(*UNIT_KEYS).agg(
        F.min(F.when(eid == vocab.form_submit, F.col("createdate"))).alias("_first_submit"),
        F.min("createdate").alias("_first_at"))
    tagged = units.join(bounds, UNIT_KEYS)
    before = F.col("_first_submit").isNull() | (F.col("createdate") < F.col("_first_submit"))
    pre = F.when(before, F.lit(1))
    counts = [F.count(F.when(before & (eid == t), 1)).cast("double").alias(f"n_{t.lower()}")
              for t in _FEATURE_TYPES]
    feats = tagged.groupBy(*UNIT_KEYS).agg(
        F.first("_first_at").alias("first_at"),
        F.max(F.col("_first_submit").isNotNull()).alias("submitted"),
        F.count(pre).cast("double").alias("n_events"),
        *counts,
        F.count_distinct(F.when(before, F.col("field_name"))).cast("double").alias("n_fields"),
        F.log1p(F.coalesce(F.sum(F.when(before, F.col("interaction_time"))), F.lit(0))
                .cast("double")).alias("log_time"),
        F.log1p(F.coalesce(
            F.max(F.when(before, F.unix_seconds("createdate")))
            - F.min(F.when(before, F.unix_seconds("createdate"))), F.lit(0)).cast("double"))
        .alias("log_span"),
    )
    return feats


FEATURES = (["n_events"] + [f"n_{t.lower()}" for t in _FEATURE_TYPES]
            + ["n_fields", "log_time", "log_span"])


def submit_propensity(fe: DataFrame, train_before, vocab: Vocabulary = DEFAULT_VOCABULARY,
                      reg: float = 0.01) -> DataFrame:
    """Probability that a transaction is submitted, learned from transactions that began
    before ``train_before`` and scored for every later one.

    Without an earlier transaction there is nothing to learn from: every score is 0.5.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = transaction_features(fe, vocab)
    cut = as_instant(train_before)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    data = assembler.transform(feats).withColumn("label", F.col("submitted").cast("double"))
    train = data.where(F.col("first_at") < cut).persist()
    try:
        if train.isEmpty():
            return feats.where(F.col("first_at") >= cut).select(
                *UNIT_KEYS, "submitted", F.lit(0.5).alias("score"))
        model = LogisticRegression(regParam=reg, maxIter=50).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(data.where(F.col("first_at") >= cut))
    return scored.select(*UNIT_KEYS, "submitted",
                         vector_to_array("probability")[1].alias("score"))


def daily_views_forecast(fe: DataFrame, horizon: int = 7, weeks: int = 4,
                         vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Each form's FORM_VIEW count for the ``horizon`` days after the log's last day.

    The forecast for a day is the mean count on the same weekday over the last
    ``weeks`` weeks (days with no view count as 0, days before the form's first
    view are left out); ``history_days`` says how many days it rests on.
    """
    views = (fe.where(F.col("eventid") == vocab.form_view)
             .groupBy("analyticskey", "formid", "date").agg(F.count(F.lit(1)).alias("views")))
    last_day = fe.agg(F.max("date")).first()[0]
    if last_day is None:
        return fe.sparkSession.createDataFrame(
            [], "analyticskey string, formid bigint, date date, forecast_views double, "
                "history_days int")
    window_start = last_day - _dt.timedelta(days=7 * weeks - 1)
    forms = views.groupBy("analyticskey", "formid").agg(F.min("date").alias("first_day"))
    spine = forms.select(
        "analyticskey", "formid",
        F.explode(F.sequence(F.greatest("first_day", F.lit(window_start)), F.lit(last_day)))
        .alias("date"))
    history = (spine.join(views, ["analyticskey", "formid", "date"], "left")
               .select("analyticskey", "formid", F.dayofweek("date").alias("dow"),
                       F.coalesce("views", F.lit(0)).alias("views")))
    by_dow = history.groupBy("analyticskey", "formid", "dow").agg(
        F.avg("views").alias("forecast_views"), F.count(F.lit(1)).cast("int").alias("history_days"))
    future = forms.select("analyticskey", "formid", F.explode(F.sequence(
        F.lit(last_day + _dt.timedelta(days=1)), F.lit(last_day + _dt.timedelta(days=horizon))))
        .alias("date")).withColumn("dow", F.dayofweek("date"))
    return (future.join(by_dow, ["analyticskey", "formid", "dow"], "left")
            .select("analyticskey", "formid", "date",
                    F.coalesce("forecast_views", F.lit(0.0)).alias("forecast_views"),
                    F.coalesce("history_days", F.lit(0)).alias("history_days")))


def task_duration_estimate(we: DataFrame, accuracy: int = 10_000,
                           vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Expected time to complete each task: the median of its completed durations, with the
    90th percentile and mean, per (tenant, definition version, task)."""
    done = we.where((F.col("eventid") == vocab.task_complete) & F.col("analyticskey").isNotNull()
                    & F.col("processversionid").isNotNull() & F.col("taskid").isNotNull()
                    & F.col("duration").isNotNull())
    d = F.col("duration").cast("double")
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return (done.groupBy("analyticskey", "processversionid", "taskid")
            .agg(F.count(F.lit(1)).alias("completions"), F.avg(d).alias("mean_duration"), q.alias("_q"))
            .select("analyticskey", "processversionid", "taskid", "completions",
                    F.col("_q")[0].alias("estimated_duration"), F.col("_q")[1].alias("p90_duration"),
                    "mean_duration"))


def event_volume_anomalies(events: DataFrame, baseline_days: int = 28, min_history: int = 7,
                           threshold: float = 3.0) -> DataFrame:
    """Tenant days whose event count is ``threshold`` standard deviations or more from the
    mean of the preceding ``baseline_days`` days (days without events count as 0).

    Every tenant's calendar runs to the log's last day, so one that falls silent shows up.
    After a constant baseline the spread of random arrivals (the mean's root, 1 at least)
    stands in for a standard deviation of 0.
    """
    daily = (events.where(F.col("analyticskey").isNotNull())
             .groupBy("analyticskey", utc_date(F.col("createdate")).alias("date"))
             .agg(F.count(F.lit(1)).alias("events")))
    last_day = daily.agg(F.max("date")).first()[0]
    spans = daily.groupBy("analyticskey").agg(F.min("date").alias("a"),
                                              F.lit(last_day).cast("date").alias("b"))
    spine = spans.select("analyticskey", F.explode(F.sequence("a", "b")).alias("date"))
    filled = (spine.join(daily, ["analyticskey", "date"], "left")
              .withColumn("events", F.coalesce("events", F.lit(0))))
    w = Window.partitionBy("analyticskey").orderBy("date").rowsBetween(-baseline_days, -1)
    scored = (filled.withColumn("baseline_mean", F.avg("events").over(w))
              .withColumn("baseline_std", F.stddev_samp("events").over(w))
              .withColumn("history_days", F.count(F.lit(1)).over(w))
              .withColumn("zscore", (F.col("events") - F.col("baseline_mean")) / F.when(
                  F.col("baseline_std") > 0, F.col("baseline_std"))
                  .otherwise(F.greatest(F.sqrt("baseline_mean"), F.lit(1.0)))))
    return (scored.where((F.col("history_days") >= min_history)
                         & (F.abs("zscore") >= threshold))
            .select("analyticskey", "date", "events", "baseline_mean", "baseline_std", "zscore",
                    F.when(F.col("zscore") > 0, "spike").otherwise("drop").alias("direction")))
