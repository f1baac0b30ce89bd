"""Exact repeats in the event log: found by their hashes, compared in full."""

import pytest

from eventloom.operators import quality
from eventloom.schemas import EVENT_COLUMNS

from tests.events import event, log


def made_up_log(spark):
    """A row three times, once with its payload in another order, its resend and two rows of their own."""
    payload = {"a": "1", "b": None}
    view = event("2024-01-02 10:00:00", "pages", "t", "view", payload)
    return log(spark, [view, view, event("2024-01-02 10:00:00", "pages", "t", "view", dict(reversed(payload.items()))),
                       event("2024-01-02 10:00:00", "pages", "t", "view", payload, pk="later"),
                       event("2024-01-02 10:00:00", "pages", None, "view", {"a": None, "b": "1"}),
                       event("2024-01-02 10:00:00", "pages", None, "view")])


def test_rows_without_a_repeat_are_not_shuffled(spark):
    single, others = quality.split_repeats(made_up_log(spark), EVENT_COLUMNS)
    assert (single.count(), others.count()) == (3, 3)
    assert "hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_hashes", [0, 10])
def test_one_row_stays_of_each(spark, broadcast_hashes):
    once = quality.dedupe_event_log(made_up_log(spark), broadcast_hashes)
    assert once.columns == EVENT_COLUMNS
    assert sorted((r.partitionkey, r.analyticskey or "", len(r.eventproperties or "")) for r in once.collect()) == [
        ("later", "t", 2), ("p", "", 0), ("p", "", 2), ("p", "t", 2)]
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("hashpartitioning") == 1
