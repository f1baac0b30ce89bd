"""Streams over a log split into arrival-ordered files equal the batch refreshes,
across several batches, a stop and restart, and a replayed batch."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from eventloom.plans import catalog
from eventloom.plans.refresh import refresh_reports, seed_table, table_path
from eventloom.streaming import windows
from eventloom.streaming.reports import FormsBatch, current_page_paths, stream_reports
from eventloom.streaming.totals import current_rows, stream_changes
from eventloom.sources import read_events, sinks, stream_events

from tests.compare import assert_same_rows, spark_rows
from tests.events import event, log

PARTS = 4


@pytest.fixture(scope="module")
def log_parts(sf_dir):
    """The event log cut, in file (arrival) order, into PARTS files with rising mtimes."""
    table = pq.read_table(os.path.join(sf_dir, "event_log.parquet"))
    folder = tempfile.mkdtemp(prefix="eventloom-parts-")
    step = -(-table.num_rows // PARTS)
    files = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _source_with(files, count):
    folder = tempfile.mkdtemp(prefix="eventloom-source-")
    for i, path in enumerate(files[:count]):
        _link(path, folder, i)
    return folder


def _link(path, folder, i):
    dest = os.path.join(folder, os.path.basename(path))
    with open(path, "rb") as src, open(dest, "wb") as out:
        out.write(src.read())
    os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))


def _seed(spark, sf_dir, names):
    root = tempfile.mkdtemp(prefix="eventloom-target-")
    for n in names:
        seed_table(catalog.load_stored(spark, sf_dir, n), table_path(root, n), n)
    return root


def _stream_twice(spark, files, domain, root, **kw):
    """Process the first half, stop, add the rest, restart from the same checkpoint."""
    source = _source_with(files, PARTS // 2)
    checkpoint = os.path.join(root, "_checkpoint")
    stream_reports(spark, source, root, domain, checkpoint, max_files_per_trigger=1, **kw)
    for i in range(PARTS // 2, PARTS):
        _link(files[i], source, i)
    stream_reports(spark, source, root, domain, checkpoint, max_files_per_trigger=1, **kw)


def test_forms_stream_equals_refresh(spark, sf_dir, log_parts):
    names = ["form_daily", "field_daily"]
    root = _seed(spark, sf_dir, names)
    _stream_twice(spark, log_parts, "forms", root, as_of=catalog.TODAY,
                  base=catalog._stored_paths(sf_dir, names))
    got_form = catalog._read_back(spark, root, "form_daily")
    got_field = catalog._read_back(spark, root, "field_daily")
    assert_same_rows(spark_rows(got_form), spark_rows(catalog.forms_refresh(spark, sf_dir)),
                     label="form_daily")
    assert_same_rows(spark_rows(got_field), spark_rows(catalog.field_daily_refresh(spark, sf_dir)),
                     label="field_daily")


def test_replayed_batch_counts_once(spark, sf_dir, log_parts):
    names = ["form_daily", "field_daily"]
    root = _seed(spark, sf_dir, names)
    handler = FormsBatch(root, catalog.TODAY, catalog._stored_paths(sf_dir, names))
    first = read_events(spark, log_parts[0])
    handler(first, 0)
    handler(first, 0)
    once = _seed(spark, sf_dir, names)
    FormsBatch(once, catalog.TODAY, catalog._stored_paths(sf_dir, names))(first, 0)
    assert_same_rows(spark_rows(catalog._read_back(spark, root, "form_daily")),
                     spark_rows(catalog._read_back(spark, once, "form_daily")), label="replay")


def test_workflow_stream_equals_refresh(spark, sf_dir, log_parts):
    names = ["process_daily", "task_daily", "definitions"]
    root = _seed(spark, sf_dir, names)
    _stream_twice(spark, log_parts, "workflow", root, base=catalog._stored_paths(sf_dir, names))
    batch_root = catalog._workflow_refresh_root(spark, sf_dir, "workflow_check")
    for n in names:
        assert_same_rows(spark_rows(catalog._read_back(spark, root, n)),
                         spark_rows(catalog._read_back(spark, batch_root, n)), label=n)


def test_page_paths_stream_equals_batch(spark, sf_dir, log_parts):
    root = tempfile.mkdtemp(prefix="eventloom-target-")
    _stream_twice(spark, log_parts, "paths", root)
    assert_same_rows(spark_rows(current_page_paths(spark, root), ["source", "destination", "total"]),
                     spark_rows(catalog.page_paths(spark, sf_dir)), label="page_paths")


def _sessions(events):
    return windows.session_report(windows.session_windows(windows.visit_intervals(events)))


@pytest.mark.parametrize("aggregate,keys,finish,batch", [
    (windows.tenant_event_counts, ["analyticskey", "applicationid", "window_start"], lambda rows: rows,
     windows.tenant_event_counts),
    (windows.form_view_slots, ["analyticskey", "formid", "slot"], windows.form_view_windows,
     lambda events: windows.form_view_windows(windows.form_view_slots(events))),
    (windows.streaming_sessions, windows.VISIT_KEYS,
     lambda rows: windows.session_report(windows.listed_sessions(rows)), _sessions),
])
def test_window_streams_equal_batch(spark, sf_dir, log_parts, aggregate, keys, finish, batch):
    root = tempfile.mkdtemp(prefix="eventloom-target-")
    source = _source_with(log_parts, PARTS // 2)

    def run():
        stream_changes(aggregate(stream_events(spark, source, 1)), f"{root}/changes", f"{root}/_checkpoint")

    run()
    for i in range(PARTS // 2, PARTS):
        _link(log_parts[i], source, i)
    run()
    want = batch(catalog.load_events(spark, sf_dir))
    got = finish(current_rows(spark, f"{root}/changes", keys))
    assert_same_rows(spark_rows(got, want.columns), spark_rows(want), label="windows")


def test_a_batch_stores_only_what_it_changes(spark, tmp_path):
    """Made-up page moves: the second file holds one of them again."""
    source = str(tmp_path / "log")
    os.mkdir(source)

    def arrive(name, urls):
        rows = [event("2024-03-01 10:00:00", "pages", "A", "view", {"referrer": "home"}, {"url": u}) for u in urls]
        log(spark, rows).coalesce(1).write.parquet(str(tmp_path / name))
        os.rename(next((tmp_path / name).glob("part-*")), f"{source}/{name}.parquet")
        stream_reports(spark, source, str(tmp_path), "paths", str(tmp_path / "checkpoint"))

    arrive("first", ["a", "b", "c"])
    arrive("second", ["b"])
    changes = spark.read.parquet(str(tmp_path / "page_path_changes"))
    assert [tuple(r) for r in changes.where("batch = 1").collect()] == [("home", "b", 2, 1)]
    got = {r.destination: r.total for r in current_page_paths(spark, str(tmp_path)).collect()}
    assert got == {"a": 1, "b": 2, "c": 1}


def test_partial_store_compaction_keeps_totals(spark):
    from pyspark.sql import functions as F

    from eventloom.streaming.state import PartialStore

    def merge(parts):
        return parts.groupBy("k").agg(F.sum("n").alias("n"))

    root = tempfile.mkdtemp(prefix="eventloom-state-")
    store = PartialStore(root, "counts", merge, compact_every=3)
    for batch in range(8):
        rows = spark.createDataFrame([("a", 1), ("b", batch)], "k string, n bigint")
        store.put(rows, batch)
        if batch == 4:
            store.put(rows, batch)
    got = {r.k: r.n for r in merge(store.read(spark)).collect()}
    assert got == {"a": 8, "b": sum(range(8))}
    assert store._generations(spark) == [2, 5]


def _days_of_forms(spark):
    """Made-up form events of three days: user 1 leaves and returns to submit, user 2 stays away."""
    def one(day, eid, user, form):
        return event(f"2024-03-{day} 10:00:00", "forms", "A", eid,
                     {"formId": form, "userId": user, "formTransaction": user}, {"sessionId": user}, user)
    return [log(spark, rows) for rows in (
        [one("01", "FORM_VIEW", "1", "7"), one("01", "FORM_VIEW", "2", "8")],
        [one("02", "FORM_VIEW", "3", "9")],
        [one("05", "FORM_SUBMIT", "1", "7")])]


def _form_rows(spark, root):
    return sorted(map(tuple, catalog._read_back(spark, root, "form_daily").collect()), key=str)


def test_daily_refreshes_and_streams_equal_one_refresh(spark):
    days = _days_of_forms(spark)
    stored = spark.createDataFrame(  # one made-up stored row that the log does not have
        [("A", 7, "2024-02-01", 4, 5, 3, 2, 60, 1)],
        "analyticskey string, formid bigint, date string, views bigint, sessions bigint, "
        "started bigint, converted bigint, convertedtotaltime bigint, dropoffs bigint"
    ).selectExpr("* except (date)", "cast(date as date) as date")
    roots = [tempfile.mkdtemp(prefix="eventloom-") for _ in range(3)]
    seeded = os.path.join(tempfile.mkdtemp(prefix="eventloom-"), "form_daily")
    for path in [table_path(r, "form_daily") for r in roots] + [seeded]:
        seed_table(stored, path, "form_daily")
    once, daily, streamed = roots
    whole = days[0].unionByName(days[1]).unionByName(days[2])
    refresh_reports(whole, once, "forms")
    seen = days[0].limit(0)
    for number, day in enumerate(days):
        seen = seen.unionByName(day)
        refresh_reports(seen, daily, "forms")
        FormsBatch(streamed, base={"form_daily": seeded})(day, number)
    want = _form_rows(spark, once)
    assert len(want) > 1 and any(r[2].month == 2 for r in want)
    assert _form_rows(spark, daily) == want
    assert _form_rows(spark, streamed) == want


def test_workflow_stream_survives_a_stop_during_a_write(spark, monkeypatch, tmp_path):
    source, root = str(tmp_path / "log"), str(tmp_path / "reports")
    os.mkdir(source)

    def arrive(day):  # made-up definitions, instances and tasks
        common = {"definitionId": day, "definitionVersionId": day, "taskId": day, "title": "Leave",
                  "active": "true", "date": f"2024-03-0{day}T10:00:00"}
        rows = [event(f"2024-03-0{day} 10:00:00", "workflow", "A", kind, common)
                for kind in ("DEFINITION_CREATE", "INSTANCE_CREATE", "TASK_COMPLETE")]
        log(spark, rows).coalesce(1).write.parquet(str(tmp_path / day))
        os.rename(next((tmp_path / day).glob("part-*")), f"{source}/{day}.parquet")

    def run():
        stream_reports(spark, source, root, "workflow", str(tmp_path / "checkpoint"))

    arrive("1")
    run()
    arrive("2")
    with monkeypatch.context() as broken:
        def stop(rows, target, report):
            for row in rows.select("date").distinct().collect():  # an overwrite deletes these first
                shutil.rmtree(f"{target}/date={row.date}", ignore_errors=True)
            raise RuntimeError("stopped during the write")
        broken.setattr(sinks, "write_partitioned", stop)
        with pytest.raises(Exception, match="stopped during the write"):
            run()
    arrive("3")
    run()
    for name in ("process_daily", "task_daily", "definitions"):
        rows = catalog._read_back(spark, root, name).collect()
        assert len(rows) == 3, name
