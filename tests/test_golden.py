"""Hand-made cases with results worked out by hand from the report definitions."""

import datetime as dt

from eventloom.operators import events as ev
from eventloom.operators import fields, forms, paths, workflow

from tests.events import event, log, ts

D = dt.date


def test_page_path_example(spark):
    # Made up for the test: visitors of a shop move between its pages.
    moves = [("shop", "cart"), ("cart", "pay"), ("pay", "thanks"), ("shop", "cart"),
             ("cart", "shop"), ("shop", "help"), ("help", "cart")]
    rows = [event(f"2024-02-11 08:{i:02d}:00", "pages", "shop-1", "view", {"referrer": r},
                  {"url": u}) for i, (r, u) in enumerate(moves)]
    p = paths.page_paths(paths.page_edges(log(spark, rows)))
    assert {(r.source, r.destination): r.total for r in p.collect()} == {
        ("shop", "cart"): 2, ("cart", "pay"): 1, ("pay", "thanks"): 1, ("cart", "shop"): 1,
        ("shop", "help"): 1, ("help", "cart"): 1}
    assert paths.destination_total(p, "cart").first().total == 3
    assert paths.destination_total(p, "nowhere").first().total == 0
    assert sorted(tuple(r) for r in paths.destination_sources(p, "cart").collect()) == [
        ("help", 1), ("shop", 2)]


def _form_case(spark):
    # A made-up day of one form (7) in tenants A and B; R is 2024-03-10 12:00:00.
    spec = [
        ("2024-03-08 09:00:00", "A", "1", "FORM_VIEW", "t1", "s1", None, None),
        ("2024-03-09 09:00:00", "A", "2", "FORM_VIEW", "t2", "s2", None, None),
        ("2024-03-09 10:00:00", "A", "3", "FORM_VIEW", "t3", "s3", None, None),
        ("2024-03-09 10:02:00", "A", "3", "FORM_SUBMIT", "t3", "s3", None, None),
        ("2024-03-09 23:00:00", "A", "5", "FIELD_FOCUS", "t7", "s7", "email", None),
        ("2024-03-10 12:00:00", "A", "2", "FORM_VIEW", "t4", "s4", None, None),
        ("2024-03-10 12:00:30", "A", "2", "FORM_VIEW", "t4", "s4", None, None),
        ("2024-03-10 12:01:00", "A", "2", "FIELD_STARTED_FILLING", "t4", "s4", "email", None),
        ("2024-03-10 12:01:10", "A", "2", "FIELD_BLUR", "t4", "s4", "email", "1500"),
        ("2024-03-10 12:01:20", "A", "2", "FIELD_BLUR", "t4", "s4", "email", "500"),
        ("2024-03-10 12:01:30", "A", "2", "FIELD_BLUR", "t4", "s4", "name", "250"),
        ("2024-03-10 12:02:00", "A", "2", "FORM_SUBMIT", "t4", "s4", None, None),
        ("2024-03-10 12:02:10.900", "A", "4", "FORM_VIEW", "t5", "s5", None, None),
        ("2024-03-10 12:02:20", "A", "4", "FIELD_BLUR", "t5", "s5", "email", "1000"),
        ("2024-03-10 12:02:40.100", "A", "4", "FORM_SUBMIT", "t5", "s5", None, None),
        ("2024-03-10 12:03:00", "B", "1", "FORM_VIEW", "t6", "s6", None, None),
        ("2024-03-10 12:03:30", "B", "1", "FIELD_BLUR", "t6", "s6", "email", "700"),
    ]
    rows = []
    for t, tenant, user, eid, tr, sess, fld, itime in spec:
        props = {"formId": "7", "userId": user, "formTransaction": tr}
        if fld:
            props["fieldName"] = fld
        if itime:
            props["interactionTime"] = itime
        rows.append(event(t, "forms", tenant, eid, props, {"sessionId": sess}, user))
    return ev.form_events(log(spark, rows))


def test_form_daily_case(spark):
    fe = _form_case(spark)
    got = sorted(tuple(r) for r in forms.form_daily(fe, "2024-03-10 12:00:00").collect())
    assert got == [
        ("A", 7, D(2024, 3, 9), 0, 0, 0, 0, 0, 1),
        ("A", 7, D(2024, 3, 10), 1, 2, 1, 2, 150, 1),
        ("B", 7, D(2024, 3, 10), 1, 1, 0, 0, 0, 0),
    ]


def test_form_views_global_scope_hides_other_tenants_user(spark):
    fe = _form_case(spark)
    views = {(r.analyticskey, r.date): r.views
             for r in forms.form_views(fe, "2024-03-10 12:00:00", scope="global").collect()}
    assert views == {("A", D(2024, 3, 10)): 1}


def test_field_daily_case(spark):
    fe = _form_case(spark)
    got = sorted(tuple(r) for r in fields.field_daily(fe, "2024-03-10 12:00:00").collect())
    assert got == [
        ("A", 7, "email", D(2024, 3, 10), 3, 3000.0, 0, 1, 0),
        ("A", 7, "name", D(2024, 3, 10), 1, 250.0, 0, -1, 0),
        ("B", 7, "email", D(2024, 3, 10), 1, 700.0, 0, 0, 0),
    ]


def _workflow_case(spark):
    # Made-up workflow events of tenant A, all collected at 2024-03-11 00:00:00.
    spec = [
        ("INSTANCE_CREATE", "2024-03-09T08:00:00", "1", "10", None, None, None, None),
        ("INSTANCE_CREATE", "2024-03-09T23:30:00-03:00", "1", "10", None, None, None, None),
        ("INSTANCE_COMPLETE", "2024-03-10T09:00:00", "1", "10", None, None, "900", None),
        ("INSTANCE_REMOVE", "2024-03-10T10:00:00", "1", "10", None, None, "55", None),
        ("TASK_COMPLETE", "2024-03-10T08:00:00", None, "10", "5", "review", "100", None),
        ("TASK_COMPLETE", "2024-03-10T08:30:00", None, "10", "5", "review", "200", None),
        ("TASK_COMPLETE", "2024-03-10T08:45:00", None, "10", "5", "approve", "50", None),
        ("DEFINITION_UPDATE", "2024-03-10T07:00:00", "1", None, None, "Leave v2", None, "true"),
        ("DEFINITION_CREATE", "2024-03-09T07:00:00", "1", None, None, "Leave", None, "false"),
        ("DEFINITION_CREATE", "2024-03-09T07:00:00", "2", None, None, "Expenses", None, "true"),
        ("DEFINITION_REMOVE", "2024-03-10T07:00:00", "2", None, None, "Expenses", None, "false"),
    ]
    rows = []
    for eid, date, d, v, task, label, dur, active in spec:
        props = {"date": date}
        for k, val in (("definitionId", d), ("definitionVersionId", v), ("taskId", task),
                       ("duration", dur), ("active", active)):
            if val is not None:
                props[k] = val
        if label is not None:
            props["name" if eid == "TASK_COMPLETE" else "title"] = label
        rows.append(event("2024-03-11 00:00:00", "workflow", "A", eid, props))
    events = ev.slice_events(log(spark, rows), "workflow", start="2024-03-11 00:00:00",
                             closed="left")
    return ev.workflow_events(events)


def test_process_daily_case(spark):
    got = sorted(tuple(r)[1:] for r in workflow.process_daily(_workflow_case(spark)).collect())
    # date, processid, version, completed, duration, removed, started
    assert got == [(D(2024, 3, 9), 1, 10, 0, 0, 0, 2), (D(2024, 3, 10), 1, 10, 1, 900, 1, 0)]


def test_task_daily_case(spark):
    got = sorted(tuple(r)[1:] for r in workflow.task_daily(_workflow_case(spark)).collect())
    assert got == [(D(2024, 3, 10), 10, 5, "approve", 1, 50),
                   (D(2024, 3, 10), 10, 5, "review", 2, 300)]


def test_definition_state_case(spark):
    changes = workflow.definition_changes(_workflow_case(spark))
    got = sorted(tuple(r)[1:] for r in workflow.definition_state(changes).collect())
    at = ts("2024-03-10 07:00:00").replace(tzinfo=None)
    assert [g[:4] for g in got] == [(1, True, False, "Leave v2"), (2, False, True, "Expenses")]
    assert all(g[4].replace(tzinfo=None) == at for g in got)
