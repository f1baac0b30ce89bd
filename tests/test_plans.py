"""Plan properties: filters reach the scan, and hot paths stay inside the JVM."""

from eventloom.plans import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_filter_is_pushed_to_parquet(spark, sf_dir):
    plan = _plan(catalog.slice_events(spark, sf_dir))
    assert "PushedFilters" in plan and "createdate" in plan.split("PushedFilters")[1][:400]


def test_reports_have_no_python_udf_or_cartesian_product(spark, sf_dir):
    for name in ("form_daily", "field_daily", "process_daily", "task_daily", "definition_state",
                 "page_paths", "page_visits", "top_page_journeys", "duplicate_event_rows"):
        plan = _plan(getattr(catalog, name)(spark, sf_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_form_report_prunes_payload_columns(spark, sf_dir):
    plan = _plan(catalog.form_daily(spark, sf_dir))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "clientip" not in schema and "partitionkey" not in schema


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from eventloom.operators import events as ev
    from eventloom.operators import forms

    events = catalog.load_events(spark, sf_dir)
    one = forms.form_daily(ev.form_events(events.coalesce(1)), catalog.CUTOFF, catalog.TODAY)
    many = forms.form_daily(ev.form_events(events.repartition(13)), catalog.CUTOFF, catalog.TODAY)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_counts_are_additive_over_splits(spark, sf_dir):
    from pyspark.sql import functions as F

    from eventloom.operators import events as ev
    from eventloom.operators import forms

    events = catalog.load_events(spark, sf_dir)
    whole = forms.form_sessions(ev.form_events(events), catalog.CUTOFF)
    left = events.where(F.hash("partitionkey") % 2 == 0)
    right = events.where(F.hash("partitionkey") % 2 != 0)
    parts = (forms.form_sessions(ev.form_events(left), catalog.CUTOFF)
             .unionByName(forms.form_sessions(ev.form_events(right), catalog.CUTOFF))
             .groupBy("analyticskey", "formid", "date").agg(F.sum("sessions").alias("sessions")))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect()))
