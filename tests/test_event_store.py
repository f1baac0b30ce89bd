"""Taking arrival buckets into the event store: any order, again, and stopped halfway."""

import shutil

import pytest
from pyspark.sql import functions as F

from eventloom.plans import catalog, event_store
from eventloom.schemas import EVENT_COLUMNS

from tests.compare import assert_same_rows, spark_rows
from tests.events import event, log


def small_log(spark):
    """Made-up events: one resent in an earlier bucket, one late, one without an application."""
    context = {"url": "u", "sessionId": "s"}
    first = event("2024-01-02 10:00:00", "pages", "t", "view", ctx=context, pk="2024-01-02 10-3")
    again = event("2024-01-02 10:00:00", "pages", "t", "view", ctx=dict(reversed(context.items())),
                  pk="2024-01-02 10-1")
    return log(spark, [first, first, again,
                       event("2024-01-01 09:00:00", "pages", "t", "view", pk="2024-01-03 00-0"),
                       event("2024-01-02 10:00:00", "", None, "x", pk="2024-01-02 10-1"),
                       event("2024-01-02 10:00:00", "Pages", "t", "view", pk="2024-01-02 10-1")])


def test_buckets_in_any_order_give_the_same_store(spark, odd_dir, tmp_path):
    events = catalog.load_events(spark, odd_dir)
    event_store.take_in(events, f"{tmp_path}/whole")
    part = F.pmod(F.xxhash64("partitionkey"), F.lit(3))
    for some in (part == 2, part >= 1, part <= 1):
        event_store.take_in(events.where(some), f"{tmp_path}/parts")
    whole, parts = (spark_rows(event_store.read_store(spark, f"{tmp_path}/{s}"), EVENT_COLUMNS)
                    for s in ("whole", "parts"))
    assert_same_rows(parts, whole)
    assert event_store.take_in(events, f"{tmp_path}/parts") == 0


def test_events_are_stored_once_under_their_day(spark, tmp_path):
    store = f"{tmp_path}/store"
    assert event_store.take_in(small_log(spark), store) == 3
    got = {(r.applicationid, str(r.date), r.events, r.first_arrival)
           for r in event_store.stored_days(spark, store).collect()}
    assert got == {("pages", "2024-01-02", 1, "2024-01-02 10-1"), ("pages", "2024-01-01", 1, "2024-01-03 00-0"),
                   ("", "2024-01-02", 1, "2024-01-02 10-1"), ("Pages", "2024-01-02", 1, "2024-01-02 10-1")}
    some = event_store.read_store(spark, store).where("application = 'pages' and day = date'2024-01-01'")
    assert len(some.inputFiles()) > 1 and some.count() == 1
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "day" in plan.split("PartitionFilters:")[1].split("]")[0]


@pytest.mark.parametrize("lost", ["events/application=pages/day=2024-01-02", "buckets"])
def test_a_stop_halfway_loses_and_doubles_nothing(spark, tmp_path, monkeypatch, lost):
    events, store = small_log(spark), f"{tmp_path}/store"
    late = F.col("partitionkey") > "2024-01-02 10-1"
    event_store.take_in(events.where(late), store)
    finish = event_store._finish
    calls = []

    def stopped(spark, store):
        calls.append(store)
        if len(calls) < 2:
            return finish(spark, store)
        # The overwrite got as far as deleting what it replaces.
        shutil.rmtree(f"{store}/{lost}")
        raise KeyboardInterrupt

    monkeypatch.setattr(event_store, "_finish", stopped)
    with pytest.raises(KeyboardInterrupt):
        event_store.take_in(events.where(~late), store)
    monkeypatch.setattr(event_store, "_finish", finish)
    event_store.take_in(events, store)
    event_store.take_in(events, f"{tmp_path}/whole")
    want = spark_rows(event_store.read_store(spark, f"{tmp_path}/whole"), EVENT_COLUMNS)
    assert_same_rows(spark_rows(event_store.read_store(spark, store), EVENT_COLUMNS), want)


def test_only_resent_events_are_compared_in_full(spark, tmp_path, monkeypatch):
    split, compared = event_store.split_repeats, []

    def watched(events, columns):
        single, others = split(events, columns)
        compared.append((single.count(), others.count()))
        return single, others

    monkeypatch.setattr(event_store, "split_repeats", watched)
    event_store.take_in(small_log(spark), f"{tmp_path}/store")
    assert compared == [(3, 3)]
    assert event_store.read_store(spark, f"{tmp_path}/store").count() == 4
