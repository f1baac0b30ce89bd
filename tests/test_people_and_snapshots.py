"""Owners, pseudonyms, reconciled reports, arrival days, monthly snapshots and the follow-up list."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventloom.operators import events as ev
from eventloom.operators import forms, identity
from eventloom.plans import arrivals, catalog, monthly, reconcile
from eventloom.schemas import DAILY_REPORTS, REPORTS
from eventloom.sources import stream_events
from eventloom.streaming import abandoned
from eventloom.streaming.totals import current_rows, stream_changes

from tests.compare import assert_same_rows, spark_rows
from tests.events import event, log


def whole_number(text):
    text = (text or "").strip(" \t\n\r\f\x0b")
    digits = text[1:] if text[:1] in "+-" else text
    ok = digits.isascii() and digits.isdigit() and -2 ** 63 <= int(text) < 2 ** 63
    return int(text) if ok else None


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_session_owners_match_union_find(spark, request, folder):
    data, parent = request.getfixturevalue(folder), {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    rows = catalog.load_events(spark, data).select(
        "analyticskey", "userid", F.col("context")["sessionId"], F.col("eventproperties")["formTransaction"],
        F.col("eventproperties")["userId"]).distinct().collect()
    for tenant, column, session, transaction, payload in rows:
        if tenant is not None:
            nodes = [(tenant, "s", session)] * bool(session) + [(tenant, "t", transaction)] * bool(transaction)
            nodes += [(tenant, "u", n) for n in map(whole_number, (column, payload)) if n is not None]
            for node in nodes:
                parent[root(node)] = root(nodes[0])
    users = {}
    for node in list(parent):
        if node[1] == "u":
            users.setdefault(root(node), set()).add(node[2])
    want = {(n[0], n[2], min(users.get(root(n), {None})), len(users.get(root(n), ())))
            for n in list(parent) if n[1] == "s"}
    got = catalog.session_owners(spark, data).collect()
    assert {(r.analyticskey, r.session_id, r.user_id, r.users) for r in got} == want
    assert len(got) == len(want) > 100


def test_session_links_are_followed_between_distinct_numbers(spark, monkeypatch):
    number, follow, types = identity._number, identity.connected_components, []
    # With the first salt all numbers are equal.
    monkeypatch.setattr(identity, "_number", lambda node, salt: number(node, salt) if salt else F.lit(1).cast("bigint"))
    monkeypatch.setattr(identity, "connected_components",
                        lambda links: types.extend(t for _, t in links.dtypes) or follow(links))
    made_up = [event("2024-03-01 10:00:00", "forms", "A", "FORM_VIEW", {"formTransaction": t}, {"sessionId": s}, u)
               for s, t, u in (("s1", "t1", None), ("s2", "t1", "7"), ("s3", "t2", "8"), ("s4", None, None))]
    got = {tuple(r)[1:] for r in identity.session_owners(log(spark, made_up)).collect()}
    assert got == {("s1", 7, 1), ("s2", 7, 1), ("s3", 8, 1), ("s4", None, 0)}
    assert types == ["bigint", "bigint"]


def test_pseudonyms_are_one_to_one_and_keep_the_reports(spark, odd_dir):
    events, secret = catalog.load_events(spark, odd_dir), b"made up for this test"
    copy = identity.pseudonymize(events, secret)
    assert copy.schema == events.schema
    fe, hidden = ev.form_events(events), ev.form_events(copy)
    for report in (forms.form_views, forms.form_started, lambda e: forms.form_dropoffs(e, catalog.TODAY)):
        assert_same_rows(spark_rows(report(hidden)), spark_rows(report(fe)))
    rest = ["partitionkey", "createdate", "applicationid", "analyticskey", "eventid", "context"]
    assert_same_rows(spark_rows(copy.select(*rest)), spark_rows(events.select(*rest)))
    assert copy.where("clientip is not null").count() == 0

    made_up = [event("2024-03-01 10:00:00", "forms", t, "FORM_VIEW", {"userId": p, "formId": "1"}, None, u)
               for t, p, u in (("A", " 7 ", "7"), ("A", "+7", "8"), ("B", "7", "x"), (None, "7", None),
                               ("A", "guest", None), ("A", "-9223372036854775808", "9007199254740993"))]
    rows = identity.pseudonymize(log(spark, made_up), secret).collect()
    payload, column = [r.eventproperties.get("userId") for r in rows], [r.userid for r in rows]
    assert payload[0] == payload[1] == column[0] != "7" and column[2] is column[3] is None
    assert len({*payload[:4], column[1], payload[5], column[5]}) == 6
    assert rows[4].eventproperties == {"formId": "1"}
    again = identity.pseudonymize(log(spark, made_up), secret).collect()
    other = identity.pseudonymize(log(spark, made_up), b"another made-up secret").collect()
    assert again == rows and other[0].userid != rows[0].userid
    numbers = range(-500, 500)
    assert len({identity.pseudonym(secret, "A", n) for n in numbers}) == len(numbers)


def test_reconciliation_finds_every_kind_of_difference(spark, tmp_path):
    events = log(spark, [  # made-up views and blurs
        event("2024-03-01 10:00:00", "forms", "A", "FORM_VIEW", {"formId": str(f), "userId": "1"}) for f in (1, 2, 3)
    ] + [event("2024-03-01 10:00:00", "forms", "A", "FIELD_BLUR",
               {"formId": "1", "fieldName": "f", "interactionTime": "0.1"})] * 3)
    fresh = reconcile.recomputed_reports(events, "2024-03-01")
    stored = {n: fresh[n] for n in DAILY_REPORTS}
    daily = fresh["form_daily"]
    stored["form_daily"] = (
        daily.where("formid = 1")
        .unionByName(daily.where("formid = 2").withColumn("dropoffs", F.lit(None).cast("bigint")))
        .unionByName(daily.where("formid = 1").withColumn("formid", F.lit(9).cast("bigint"))))
    stored["field_daily"] = fresh["field_daily"].withColumn("totaltime", F.lit(0.1 + 0.1 + 0.1))
    got = {r.report: tuple(r)[2:] for r in reconcile.reconcile_reports(
        events, stored, "2024-03-01", str(tmp_path / "out")).collect()}
    assert got == {"form_daily": (1, 1, 1, 1), "field_daily": (0, 0, 1, 0)}
    kept = {r.formid: r for r in spark.read.parquet(str(tmp_path / "out" / "form_daily")).collect()}
    assert {f: r.outcome for f, r in kept.items()} == {2: "different", 3: "only_log", 9: "only_stored"}
    assert kept[2].stored.dropoffs is None and kept[2].log.dropoffs == 0


def test_reconciliation_covers_all_keys(spark, sf_dir):
    counts = catalog.report_reconciliation(spark, sf_dir).collect()
    fresh = reconcile.recomputed_reports(catalog.load_events(spark, sf_dir), catalog.TODAY)
    for name in DAILY_REPORTS:
        keys = REPORTS[name].keys
        both = fresh[name].select(*keys).union(catalog.load_stored(spark, sf_dir, name).select(*keys)).distinct()
        assert sum(sum(tuple(r)[2:]) for r in counts if r.report == name) == both.count()


def test_arrival_days_are_counted_once_in_any_number_of_runs(spark, sf_dir, tmp_path):
    events = catalog.load_events(spark, sf_dir)
    log_path, figures = str(tmp_path / "log"), str(tmp_path / "figures")
    counted = []
    for low, high in (("", "2024-01-20"), ("2024-01-20", "2024-02-25"), ("2024-02-25", "9")):
        part = events.where((F.col("partitionkey") >= low) & (F.col("partitionkey") < high))
        arrivals.store_by_arrival_day(part, log_path)
        counted.append(arrivals.count_new_arrivals(spark, log_path, figures))
        assert arrivals.count_new_arrivals(spark, log_path, figures) == []
    assert all(counted) and len(sum(counted, [])) == len(set(sum(counted, [])))
    assert_same_rows(spark_rows(arrivals.figures_as_known(spark, figures)),
                     spark_rows(catalog.form_figures_as_known(spark, sf_dir)))


def test_rows_of_an_arrival_day_are_gathered_before_they_are_written(spark, tmp_path):
    rows = [event("2024-03-01 10:00:00", "forms", "A", "FORM_VIEW", {"formId": "1"}, pk=f"2024-03-0{d} 10-0")
            for d in (1, 2, 3)] * 8  # made-up views
    arrivals.store_by_arrival_day(log(spark, rows).repartition(8), str(tmp_path / "log"))
    assert [len(list(day.glob("*.parquet"))) for day in (tmp_path / "log").glob("known_on=*")] == [1, 1, 1]


def test_a_published_month_stays_as_it_was(spark, sf_dir, tmp_path):
    events, target, month = catalog.load_events(spark, sf_dir), str(tmp_path / "paths"), dt.date(2024, 2, 1)
    monthly.publish_month(events, month, target)
    before = spark_rows(monthly.published_months(spark, target))
    with pytest.raises(AnalysisException):
        monthly.publish_month(events.limit(10), month, target)
    assert before and spark_rows(monthly.published_months(spark, target)) == before


def test_the_follow_up_list_changes_with_time_and_returns(spark, tmp_path):
    source, number = tmp_path / "log", [0]
    source.mkdir()

    def arrive(*rows):
        number[0] += 1
        log(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"new-{number[0]}"))
        new = next((tmp_path / f"new-{number[0]}").glob("part-*"))
        os.rename(new, source / f"{number[0]}.parquet")
        stream_changes(abandoned.form_activity(stream_events(spark, str(source), 1)),
                       str(tmp_path / "activity"), str(tmp_path / "checkpoint"))
        people = current_rows(spark, str(tmp_path / "activity"), abandoned.PERSON)
        return {r.user_id: r.idle_days for r in abandoned.abandoned_forms(people).collect()}

    def form(day, kind, user):  # made-up form events
        return event(f"2024-03-0{day} 10:00:00", "forms", "A", kind, {"formId": "1", "userId": user})

    assert arrive(form(1, "FORM_VIEW", "1"), form(1, "FORM_VIEW", "2"), form(1, "FORM_VIEW", "3")) == {}
    assert arrive(event("2024-03-03 09:00:00", "search", "B", "search")) == {1: 2, 2: 2, 3: 2}
    assert arrive(form(3, "FORM_VIEW", "1"), form(1, "FORM_SUBMIT", "2")) == {3: 2}
    assert arrive(form(5, "FORM_SUBMIT", "4"), form(1, "FORM_VIEW", "3")) == {1: 2, 3: 4}
