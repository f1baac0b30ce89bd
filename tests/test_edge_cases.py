"""Edge cases of parsing, tie-breaking, merging and writing, on small made-up rows."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from eventloom.functions import java_trim, parse_decimal, parse_instant, parse_long, written_date
from eventloom.operators import events as ev
from eventloom.operators import fields, paths, workflow
from eventloom.operators.rollup import apply_retention, merge_rollup
from eventloom.plans.refresh import refresh_reports, seed_table, table_path
from eventloom.schemas import REPORTS
from eventloom.sources import read_report, sinks, upsert_report

from tests.compare import assert_same_rows, spark_rows
from tests.events import event, log, ts

D = dt.date


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_parse_long(spark):
    vals = [" 42 ", "+5", "-7", "1.5", "", "abc", "99999999999999999999", None, "\t8\n"]
    got = [r[0] for r in _one_col(spark, vals).select(parse_long(F.col("s"))).collect()]
    assert got == [42, 5, -7, None, None, None, None, None, 8]


def test_parse_decimal(spark):
    vals = ["12.5", "-", "", ".5", "1e3", " 7 ", "3.", None]
    got = [r[0] for r in _one_col(spark, vals).select(parse_decimal(F.col("s"))).collect()]
    assert [None if g is None else float(g) for g in got] == [12.5, None, None, 0.5, None, 7.0,
                                                              3.0, None]


def test_written_date_ignores_offset(spark):
    vals = ["2024-03-09T23:30:00-03:00", "2024-03-09 10:00:00", "09/03/2024", "2024-03-09",
            "2024-03-09X", None]
    got = [r[0] for r in _one_col(spark, vals).select(written_date(F.col("s"))).collect()]
    assert got == [D(2024, 3, 9), D(2024, 3, 9), None, D(2024, 3, 9), None, None]


def test_parse_instant_offsets(spark):
    vals = ["2024-03-30T15:14:33.460+09:00", "2024-03-30T15:14:33Z", "2024-03-30 15:14:33",
            "2024-03-30T15:14:33", "30/03/2024"]
    got = [r[0] for r in _one_col(spark, vals).select(
        F.unix_micros(parse_instant(F.col("s")))).collect()]
    base = int(ts("2024-03-30 15:14:33").timestamp()) * 1_000_000
    assert got == [base - 9 * 3600 * 1_000_000 + 460_000, base, base, base, None]


def test_java_trim_and_edges_keep_self_loops(spark):
    # Made-up page events: padded URLs, an empty referrer, a self-loop, a missing referrer.
    rows = [event("2024-03-01 10:00:00", "pages", "T", "view", {"referrer": "\t a \n"},
                  {"url": " b\r\n"}),
            event("2024-03-01 10:00:01", "pages", "T", "view", {"referrer": ""}, {"url": "b"}),
            event("2024-03-01 10:00:02", "pages", "T", "view", {"referrer": "b"}, {"url": "b"}),
            event("2024-03-01 10:00:03", "pages", "T", "view", {}, {"url": "b"}),
            event("2024-03-01 10:00:04", "workflow", "T", "x", {"referrer": "a"}, None)]
    got = sorted(tuple(r) for r in paths.page_edges(log(spark, rows)).collect())
    assert got == [("", "b"), ("a", "b"), ("b", "b")]
    assert _one_col(spark, ["\x00\x1f x \x20"]).select(java_trim(F.col("s"))).first()[0] == "x"


def _changes(spark, spec):
    rows = [event("2024-03-11 00:00:00", "workflow", "A", eid,
                  {k: v for k, v in (("definitionId", "1"), ("date", date), ("title", title),
                                     ("active", active)) if v is not None})
            for eid, date, title, active in spec]
    return workflow.definition_changes(ev.workflow_events(log(spark, rows)))


def test_definition_ties_and_undelete(spark):
    tie = _changes(spark, [("DEFINITION_UPDATE", "2024-03-10T07:00:00", "b", "true"),
                           ("DEFINITION_REMOVE", "2024-03-10T07:00:00", "b", "false"),
                           ("DEFINITION_CREATE", "2024-03-10T07:00:00", "a", "true")])
    (r,) = workflow.definition_state(tie).collect()
    assert (r.deleted, r.title) == (True, "b")
    titles = _changes(spark, [("DEFINITION_UPDATE", "2024-03-10T07:00:00", "b", "true"),
                              ("DEFINITION_UPDATE", "2024-03-10T07:00:00", "a", None),
                              ("DEFINITION_UPDATE", "2024-03-10T07:00:00", "a", "false")])
    (r,) = workflow.definition_state(titles).collect()
    assert (r.title, r.active) == ("a", False)
    undelete = _changes(spark, [("DEFINITION_REMOVE", "2024-03-10T07:00:00", "x", "false"),
                                ("DEFINITION_UPDATE", "2024-03-11T07:00:00", "x", "true"),
                                ("DEFINITION_UPDATE", "10/03/2024", "stale", "false")])
    (r,) = workflow.definition_state(undelete).collect()
    assert (r.deleted, r.active, r.title) == (False, True, "x")


def test_stored_state_loses_to_changes_of_equal_or_unknown_time(spark):
    schema = REPORTS["definitions"].schema
    stored = spark.createDataFrame(
        [("A", 1, True, False, "old", None), ("A", 2, True, False, "kept", None),
         ("A", 3, True, False, "same-time", ts("2024-03-10 07:00:00"))], schema)
    changes = _changes(spark, [("DEFINITION_UPDATE", "2024-03-01T00:00:00", "new", "false")])
    changes = changes.unionByName(
        changes.withColumn("processid", F.lit(3).cast("bigint"))
        .withColumn("changed_at", F.lit(ts("2024-03-10 07:00:00"))))
    got = {r.processid: r.title for r in workflow.definition_state(changes, stored).collect()}
    assert got == {1: "new", 2: "kept", 3: "new"}


def test_renamed_task_gives_two_rows(spark):
    rows = [event("2024-03-11 00:00:00", "workflow", "A", "TASK_COMPLETE",
                  {"definitionVersionId": "10", "taskId": "5", "date": "2024-03-10", "name": n,
                   "duration": "1.5"}) for n in ("review", "Review", "review")]
    rows.append(event("2024-03-11 00:00:00", "workflow", "A", "TASK_COMPLETE",
                      {"definitionVersionId": "10", "taskId": "5", "date": "2024-03-10"}))
    got = sorted((r.name or "", r.total, r.totalduration)
                 for r in workflow.task_daily(ev.workflow_events(log(spark, rows))).collect())
    assert got == [("", 1, 0), ("Review", 1, 1), ("review", 2, 3)]


def test_retention_boundary(spark):
    schema = REPORTS["form_daily"].schema
    rows = [("A", 1, D(2024, 3, 31) - dt.timedelta(days=age), 1, 1, 1, 1, 1, 1)
            for age in (89, 90, 91)]
    kept = apply_retention(spark.createDataFrame(rows, schema), "2024-03-31", 90).collect()
    assert [r.date for r in kept] == [D(2024, 1, 2)]


def test_merge_rollup_sums_and_maxes_with_nulls(spark):
    rep = REPORTS["form_daily"]
    prior = spark.createDataFrame([("A", 1, D(2024, 1, 1), None, 2, 0, 0, 0, 5)], rep.schema)
    delta = spark.createDataFrame([("A", 1, D(2024, 1, 1), 1, 1, 0, 0, -3, 2),
                                   ("A", 2, D(2024, 1, 1), 1, 0, 0, 0, 0, 0)], rep.schema)
    got = sorted(tuple(r) for r in merge_rollup(prior, delta, rep).collect())
    assert got == [("A", 1, D(2024, 1, 1), 1, 3, 0, 0, -3, 5), ("A", 2, D(2024, 1, 1), 1, 0, 0, 0, 0, 0)]


def test_read_report_missing_table_is_empty(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="eventloom-"), "nothing")
    assert read_report(spark, missing, "task_daily").count() == 0


def test_upsert_keeps_untouched_dates_and_rerun_changes_nothing(spark):
    rep = REPORTS["form_daily"]
    target = os.path.join(tempfile.mkdtemp(prefix="eventloom-"), "form_daily")
    stored = spark.createDataFrame([("A", 1, D(2024, 1, 1), 9, 9, 9, 9, 9, 9),
                                    ("A", 1, D(2024, 1, 2), 9, 9, 9, 9, 9, 9),
                                    ("A", 2, D(2024, 1, 2), 9, 9, 9, 9, 9, None)], rep.schema)
    seed_table(stored, target, "form_daily")
    rows = spark.createDataFrame([("A", 1, D(2024, 1, 2), 1, 1, 1, 1, 1, 1)], rep.schema)
    upsert_report(rows, target, rep)
    once = spark_rows(read_report(spark, target, rep))
    upsert_report(rows, target, rep)
    assert_same_rows(spark_rows(read_report(spark, target, rep)), once)
    assert sorted(once, key=str) == sorted([("A", 1, D(2024, 1, 1), 9, 9, 9, 9, 9, 9),
                                            ("A", 1, D(2024, 1, 2), 1, 1, 1, 1, 1, 1),
                                            ("A", 2, D(2024, 1, 2), 9, 9, 9, 9, 9, None)], key=str)


def test_refresh_twice_is_idempotent(spark, sf_dir):
    from eventloom.plans import catalog

    root = tempfile.mkdtemp(prefix="eventloom-")
    for n in ("form_daily", "field_daily", "process_daily", "task_daily", "definitions",
              "page_paths"):
        seed_table(catalog.load_stored(spark, sf_dir, n), table_path(root, n), n)
    events = catalog.load_events(spark, sf_dir)
    snapshots = []
    for _ in range(2):
        refresh_reports(events, root, "forms", as_of="2024-03-31")
        refresh_reports(events, root, "workflow")
        refresh_reports(events, root, "paths")
        snapshots.append({n: spark_rows(read_report(spark, table_path(root, n), n))
                          for n in ("form_daily", "field_daily", "process_daily", "task_daily",
                                    "definitions", "page_paths")})
    for n in snapshots[0]:
        assert_same_rows(snapshots[1][n], snapshots[0][n], label=n)


def test_incremental_workflow_refresh_equals_full(spark, sf_dir):
    from eventloom.plans import catalog

    events = catalog.load_events(spark, sf_dir)
    full, part = tempfile.mkdtemp(prefix="eventloom-"), tempfile.mkdtemp(prefix="eventloom-")
    for root in (full, part):
        for n in ("process_daily", "task_daily", "definitions"):
            seed_table(catalog.load_stored(spark, sf_dir, n), table_path(root, n), n)
    refresh_reports(events, full, "workflow")
    refresh_reports(events, part, "workflow", end="2024-02-15 00:00:00")
    refresh_reports(events, part, "workflow", start="2024-02-15 00:00:00")
    for n in ("process_daily", "task_daily", "definitions"):
        assert_same_rows(spark_rows(read_report(spark, table_path(part, n), n)),
                         spark_rows(read_report(spark, table_path(full, n), n)), label=n)


def test_extract_properties_and_strict_mode(spark):
    import pytest

    rows = [event("2024-03-01 10:00:00", "forms", "T", "FORM_VIEW",
                  {"formId": " 12 ", "when": "2024-03-01T10:00:00+01:00", "ok": "TRUE"}),
            event("2024-03-01 10:00:01", "forms", "T", "FORM_VIEW", {"formId": "x12"}),
            event("2024-03-01 10:00:02", "forms", "T", "FORM_SUBMIT", {"formId": "3"})]
    df = log(spark, rows)
    got = ev.extract_properties(df, ["FORM_VIEW"], {"formid": ("formId", "long"),
                                                    "at": ("when", "instant"),
                                                    "ok": ("ok", "bool")}).collect()
    assert [(r.formid, r.ok) for r in got] == [(12, True), (None, None)]
    assert got[0].at.replace(tzinfo=None) == dt.datetime(2024, 3, 1, 9, 0)
    assert ev.form_events(df).count() == 2
    with pytest.raises(Exception, match="malformed formId"):
        ev.form_events(df, strict=True).collect()


def test_journeys_and_sessions_across_chunks(spark):
    from eventloom.operators.visits import page_triples, visit_events
    from eventloom.streaming import windows

    # A made-up long visit (plus a short one) cut into many chunks: triples and
    # sessions must not depend on where the chunk boundaries fall.
    base = ts("2024-03-01 10:00:00")
    urls = ["a", "b", "c", "a", "d", "b"]
    rows = [event(base + dt.timedelta(minutes=7 * i if i % 9 else 40 * i), "pages", "T", "view",
                  {}, {"sessionId": "s1", "url": urls[i % len(urls)]}) for i in range(60)]
    rows += [event(base + dt.timedelta(minutes=i), "pages", "T", "view", {},
                   {"sessionId": "s2", "url": u}) for i, u in enumerate("xyz")]
    ve = visit_events(log(spark, rows))
    got = sorted(tuple(r) for r in page_triples(ve).collect())
    ordered = {}
    for r in sorted(ve.collect(), key=lambda r: (r.session_id, r.createdate, r.url)):
        ordered.setdefault(r.session_id, []).append(r.url)
    want = sorted((u[i], u[i + 1], u[i + 2]) for u in ordered.values() for i in range(len(u) - 2))
    assert got == want
    sessions = sorted((r.session_id, r.views) for r in windows.session_report(
        windows.session_windows(windows.visit_intervals(log(spark, rows)))).collect())
    times = sorted(base + dt.timedelta(minutes=7 * i if i % 9 else 40 * i) for i in range(60))
    brute, count = [], 1
    for prev, cur in zip(times, times[1:]):
        if cur - prev >= dt.timedelta(minutes=30):
            brute.append(count)
            count = 0
        count += 1
    brute.append(count)
    assert sorted(v for s, v in sessions if s == "s1") == sorted(brute)
    assert [v for s, v in sessions if s == "s2"] == [3]


def test_conversion_time_across_sessions_and_resubmits(spark):
    from eventloom.operators import forms

    # Made-up transaction t1 of user 9: viewed in two sessions, submitted in both, and
    # resubmitted on a later day; another transaction has a submit before its view.
    def fev(t, eid, tr, sess, user="9"):
        return event(t, "forms", "A", eid, {"formId": "4", "userId": user, "formTransaction": tr},
                     {"sessionId": sess}, user)

    rows = [fev("2024-03-01 10:00:00", "FORM_VIEW", "t1", "s1"),
            fev("2024-03-01 10:05:00", "FORM_SUBMIT", "t1", "s1"),
            fev("2024-03-01 11:00:00", "FORM_VIEW", "t1", "s2"),
            fev("2024-03-01 11:00:40", "FORM_SUBMIT", "t1", "s2"),
            fev("2024-03-03 09:00:00", "FORM_SUBMIT", "t1", "s1"),
            fev("2024-03-02 08:00:10", "FORM_SUBMIT", "t2", "s3"),
            fev("2024-03-02 08:00:30", "FORM_VIEW", "t2", "s3"),
            event("2024-03-02 08:00:40", "forms", "A", "FORM_SUBMIT",
                  {"formId": "4", "userId": "9", "formTransaction": "t2"}, {"sessionId": "s3"})]
    fe = ev.form_events(log(spark, rows))
    got = sorted(tuple(r) for r in forms.form_conversion_time(fe).collect())
    # t1: the largest pair is the later-day resubmit in s1 minus the s1 view, dated that day;
    # t2: submit 20 s before its view gives -20; the submit without a userid adds nothing.
    assert got == [("A", 4, D(2024, 3, 2), -20), ("A", 4, D(2024, 3, 3), 47 * 3600)]
    conv = {r.date: r.converted for r in forms.form_conversions(fe).collect()}
    assert conv == {D(2024, 3, 1): 2, D(2024, 3, 2): 2, D(2024, 3, 3): 1}


def test_empty_log_gives_empty_reports(spark):
    from eventloom.operators import fields, forms

    fe = ev.form_events(log(spark, []))
    assert forms.form_daily(fe, "2024-03-01 00:00:00", "2024-03-31").count() == 0
    assert fields.field_daily(fe, "2024-03-01 00:00:00").count() == 0
    assert workflow.process_daily(ev.workflow_events(log(spark, []))).count() == 0


def test_snapshot_refuses_an_existing_target(spark):
    import pytest

    from eventloom.sources import write_snapshot

    target = os.path.join(tempfile.mkdtemp(prefix="eventloom-"), "page_paths")
    rows = spark.createDataFrame([("a", "b", 1)], "source string, destination string, total bigint")
    write_snapshot(rows, target)
    with pytest.raises(Exception):
        write_snapshot(rows, target)
    write_snapshot(rows, target, mode="overwrite")
    assert spark.read.parquet(target).count() == 1


def test_incremental_forms_refresh_follows_as_of(spark, sf_dir):
    from eventloom.plans import catalog
    from eventloom.plans.refresh import last_as_of

    events = catalog.load_events(spark, sf_dir)
    full, part = tempfile.mkdtemp(prefix="eventloom-"), tempfile.mkdtemp(prefix="eventloom-")
    refresh_reports(events, full, "forms", as_of="2024-03-31")
    refresh_reports(events, part, "forms", as_of="2024-03-20")
    # A new day with a narrow range: every form's drop-offs must still move.
    refresh_reports(events, part, "forms", start="2024-03-30 00:00:00", as_of="2024-03-31")
    assert last_as_of(spark, part) == "2024-03-31"
    for n in ("form_daily", "field_daily"):
        assert_same_rows(spark_rows(read_report(spark, table_path(part, n), n)),
                         spark_rows(read_report(spark, table_path(full, n), n)), label=n)
    # Same day, narrow range: only touched forms are recomputed, and the tables still agree.
    refresh_reports(events, part, "forms", start="2024-03-30 00:00:00", as_of="2024-03-31")
    assert_same_rows(spark_rows(read_report(spark, table_path(part, "form_daily"), "form_daily")),
                     spark_rows(read_report(spark, table_path(full, "form_daily"), "form_daily")))


def test_quarantine_splits_the_log_exactly(spark, odd_dir):
    from eventloom.operators.quality import identity_columns
    from eventloom.plans import catalog

    events = catalog.load_events(spark, odd_dir)
    passed, rejected = ev.split_quarantine(events)
    ident = [c for c in identity_columns()]
    whole = events.select(*ident).groupBy(*[c for c in events.select(*ident).columns]).count()
    parts = (passed.select(*ident).unionByName(rejected.drop("reason").select(*ident))
             .groupBy(*[c for c in events.select(*ident).columns]).count())
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"no_tenant", "unknown_type", "bad_form_id", "bad_date", "bad_definition",
                       "bad_version", "bad_task"}
    assert passed.where(ev.quarantine_reason().isNotNull()).count() == 0


def test_totals_keep_all_decimals_and_survive_oversized_ones(spark):
    times = ["0.0000004"] * 5 + ["0.1234567", "-", None]  # made-up interaction times
    blurs = log(spark, [event("2024-03-02 10:00:00", "forms", "A", "FIELD_BLUR",
                              {"formId": "1", "fieldName": "f", "interactionTime": t}) for t in times])
    row = fields.field_interactions(ev.form_events(blurs)).first()
    assert (row.interactions, row.totaltime) == (8, 0.1234587)

    def daily(*durations):
        return workflow.process_daily(ev.workflow_events(log(spark, [
            event("2024-03-02 10:00:00", "workflow", "A", "INSTANCE_COMPLETE",
                  {"definitionId": "1", "definitionVersionId": "1", "date": "2024-03-02", "duration": d})
            for d in durations]))).first().totalduration

    assert daily("0.9999999") == 0 and daily("0.9999999", "0.0000001") == 1
    assert daily("9000000000000000000", "9000000000000000000") is None


class Stopped(Exception):
    """Raised in place of a process that is killed."""


@pytest.mark.parametrize("domain", ["forms", "workflow", "paths"])
def test_a_write_stopped_after_deleting_is_completed(spark, monkeypatch, domain):
    """The table's files are gone when the run stops; the next run has all rows again."""
    def day(n):  # made-up events of three applications
        return [event(f"2024-03-0{n} 10:00:00", "forms", "A", "FORM_VIEW", {"formId": str(n), "userId": "1"}),
                event(f"2024-03-0{n} 10:00:00", "workflow", "A", "INSTANCE_CREATE",
                      {"definitionId": str(n), "definitionVersionId": "1", "date": f"2024-03-0{n}"}),
                event(f"2024-03-0{n} 10:00:00", "pages", "A", "view", {"referrer": "a"}, {"url": str(n)})]

    name = {"forms": "form_daily", "workflow": "process_daily", "paths": "page_paths"}[domain]
    whole, root, once = [*day(1), *day(2)], tempfile.mkdtemp(), tempfile.mkdtemp()
    refresh_reports(log(spark, day(1)), root, domain, as_of="2024-03-05")
    with monkeypatch.context() as broken:
        def stop(rows, target, *args, **options):
            shutil.rmtree(target)
            raise Stopped
        broken.setattr(sinks, "write_partitioned", stop)
        with pytest.raises(Stopped):
            refresh_reports(log(spark, whole), root, domain, as_of="2024-03-05")
    sinks.finish_write(spark, f"{root}/{name}", REPORTS[name])
    assert read_report(spark, f"{root}/{name}", name).count() > 0
    refresh_reports(log(spark, whole), root, domain, as_of="2024-03-05")
    refresh_reports(log(spark, whole), once, domain, as_of="2024-03-05")
    rows = [sorted(map(str, read_report(spark, f"{r}/{name}", name).collect())) for r in (root, once)]
    assert rows[0] == rows[1] and len(rows[0]) >= 2
