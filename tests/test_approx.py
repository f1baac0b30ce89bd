"""Approximate jobs within their stated error of exact DuckDB answers."""

import pytest

from eventloom.plans import catalog

from tests.compare import duck_connect

FE = """
WITH f AS (
    SELECT analyticskey, CAST(timezone('UTC', createdate) AS DATE) AS date, eventid, createdate, userid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS formid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['userId'], '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS user_id,
           eventproperties['formTransaction'] AS tr, context['sessionId'] AS sess
    FROM event_log WHERE applicationid = 'forms' AND analyticskey IS NOT NULL
)
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    return path, duck_connect(path)


def _within(got, want, tight, tight_share, loose):
    assert set(got) == set(want)
    errs = [abs(got[k] - want[k]) / want[k] for k in want]
    assert sum(e <= tight for e in errs) >= tight_share * len(errs)
    assert max(errs) <= loose


def test_form_viewers(spark, data):
    path, con = data
    want = {(a, f, d): n for a, f, d, n in con.sql(FE + """
        SELECT analyticskey, formid, date, count(DISTINCT user_id) FROM f
        WHERE eventid = 'FORM_VIEW' AND formid IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""").fetchall()}
    got = {(r.analyticskey, r.formid, r.date): r.viewers
           for r in catalog.approx_form_viewers(spark, path).collect()}
    _within(got, want, 0.05, 0.95, 0.15)


def test_daily_active_users(spark, data):
    path, con = data
    want = {(a, d): n for a, d, n in con.sql("""
        SELECT analyticskey, CAST(timezone('UTC', createdate) AS DATE), count(DISTINCT userid)
        FROM event_log WHERE analyticskey IS NOT NULL AND userid IS NOT NULL GROUP BY ALL""").fetchall()}
    got = {(r.analyticskey, r.date): r.users
           for r in catalog.approx_daily_active_users(spark, path).collect()}
    _within(got, want, 0.02, 0.95, 0.10)


def test_conversion_time_quantiles(spark, data):
    path, con = data
    rows = con.sql(FE + """,
        s AS (SELECT * FROM f WHERE formid IS NOT NULL AND eventid = 'FORM_SUBMIT'
              AND createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00'),
        v AS (SELECT * FROM f WHERE formid IS NOT NULL AND eventid = 'FORM_VIEW'),
        p AS (SELECT s.analyticskey, s.userid, s.formid, s.tr,
                     floor(epoch_us(s.createdate) / 1e6) - floor(epoch_us(v.createdate) / 1e6) AS secs
              FROM s JOIN v ON s.analyticskey = v.analyticskey AND s.userid = v.userid
               AND s.formid = v.formid AND s.tr = v.tr AND s.sess = v.sess)
        SELECT analyticskey, formid, list_sort(list(secs)) FROM (
            SELECT analyticskey, userid, formid, tr, max(secs) AS secs FROM p GROUP BY ALL)
        GROUP BY ALL""").fetchall()
    want = {(a, f): vals for a, f, vals in rows}
    got = {(r.analyticskey, r.formid): r for r in
           catalog.approx_conversion_time_quantiles(spark, path).collect()}
    assert set(got) == set(want)
    for key, vals in want.items():
        n = len(vals)
        r = got[key]
        assert r.transactions == n
        slack = max(1, 0.01 * n)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [i for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(i - q * n) for i in ranks) <= slack + 1
