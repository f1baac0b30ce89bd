"""Predictive jobs: held-out quality, and brute-force checks on small made-up inputs."""

import datetime as dt
import statistics

import pytest

from eventloom.operators import insights
from eventloom.plans import catalog
from eventloom.schemas import EVENT_SCHEMA
from eventloom.operators.events import form_events, workflow_events


def _auc(rows):
    pos = [r.score for r in rows if r.submitted]
    neg = [r.score for r in rows if not r.submitted]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_submit_propensity_held_out_auc(spark, data_root, folder):
    import os

    rows = catalog.submit_propensity(spark, os.path.join(data_root, folder)).collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    keys = [(r.analyticskey, r.formid, r.user_id, r.form_transaction) for r in rows]
    assert len(keys) == len(set(keys))
    assert _auc(rows) >= 0.70


def _event(ts, app, tenant, eid, props, ctx=None, user=None):
    return ("p", ts, app, tenant, eid, None, ctx or {}, props, user)


def test_forecast_is_weekday_mean_of_last_four_weeks(spark):
    # Made-up views of one form: on day i of January (from 0), 1 + i % 3 views.
    base = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = []
    for day in range(31):
        for k in range(1 + day % 3):
            rows.append(_event(base + dt.timedelta(days=day, minutes=k), "forms", "T", "FORM_VIEW",
                               {"formId": "5", "userId": "1"}))
    fe = form_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    got = {r.date: r.forecast_views for r in insights.daily_views_forecast(fe).collect()}
    last = dt.date(2024, 1, 31)
    for d in range(1, 8):
        target = last + dt.timedelta(days=d)
        same = [1 + (x.day - 1) % 3 for x in (last - dt.timedelta(days=i) for i in range(28))
                if x.weekday() == target.weekday()]
        assert got[target] == pytest.approx(statistics.mean(same))


def test_anomalies_flag_a_spike(spark):
    # Made-up volume: five events a day, then one day with fifty.
    base = dt.datetime(2024, 2, 1, 9, tzinfo=dt.timezone.utc)
    rows = []
    for day in range(40):
        n = 50 if day == 35 else 5 + (day % 2)
        rows += [_event(base + dt.timedelta(days=day, seconds=s), "pages", "T", "view", {})
                 for s in range(n)]
    out = insights.event_volume_anomalies(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert [(r.date, r.direction) for r in out] == [(dt.date(2024, 3, 7), "spike")]


def test_task_estimate_is_the_median(spark):
    # Made-up completions of one task with durations 1..9 seconds, one unparseable.
    rows = [_event(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), "workflow", "T",
                   "TASK_COMPLETE", {"definitionVersionId": "10", "taskId": "3",
                                     "date": "2024-03-01", "duration": str(1000 * i)})
            for i in range(1, 10)]
    rows.append(_event(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), "workflow", "T",
                       "TASK_COMPLETE", {"definitionVersionId": "10", "taskId": "3",
                                         "date": "2024-03-01", "duration": "-"}))
    we = workflow_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    (r,) = insights.task_duration_estimate(we).collect()
    assert (r.completions, r.estimated_duration, r.mean_duration) == (9, 5000.0, 5000.0)


def test_anomalies_after_a_constant_level_and_silence(spark):
    # Made-up volume: A jumps from a steady 5 to 100, B goes silent after a steady 30.
    base = dt.datetime(2024, 2, 1, 9, tzinfo=dt.timezone.utc)
    rows = [_event(base + dt.timedelta(days=day, seconds=s), "pages", tenant, "view", {})
            for day in range(20) for tenant, n in (("A", 100 if day == 19 else 5),
                                                   ("B", 30 if day < 19 else 0)) for s in range(n)]
    out = insights.event_volume_anomalies(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    day = dt.date(2024, 2, 20)
    assert {(r.analyticskey, r.date, r.direction) for r in out} == {("A", day, "spike"),
                                                                   ("B", day, "drop")}
