-- The daily form report: six metrics unioned and summed per tenant, form and day.
WITH fe AS (
    SELECT analyticskey, createdate, CAST(timezone('UTC', createdate) AS DATE) AS date, eventid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS formid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['userId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS user_id,
           userid,
           eventproperties['formTransaction'] AS form_transaction,
           context['sessionId'] AS session_id,
           eventproperties['fieldName'] AS field_name,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['interactionTime'], '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(38,18)) AS interaction_time
    FROM event_log
    WHERE applicationid = 'forms' AND analyticskey IS NOT NULL
), f AS (SELECT * FROM fe WHERE formid IS NOT NULL),
sess AS (SELECT analyticskey, formid, date, count(*) AS n FROM f
         WHERE eventid = 'FORM_VIEW' AND createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00' GROUP BY ALL),
conv AS (SELECT analyticskey, formid, date, count(*) AS n FROM f
         WHERE eventid = 'FORM_SUBMIT' AND createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00' GROUP BY ALL),
kv AS (SELECT * FROM f WHERE eventid = 'FORM_VIEW' AND user_id IS NOT NULL),
vfirst AS (SELECT analyticskey, formid, user_id, min(createdate) AS t FROM kv
           WHERE createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00' AND NOT EXISTS (
               SELECT 1 FROM kv o WHERE o.createdate <= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND o.analyticskey = kv.analyticskey
               AND o.formid = kv.formid AND o.user_id = kv.user_id)
           GROUP BY ALL),
vw AS (SELECT analyticskey, formid, CAST(timezone('UTC', t) AS DATE) AS date, count(*) AS n FROM vfirst GROUP BY ALL),
ks AS (SELECT * FROM f WHERE eventid = 'FIELD_STARTED_FILLING' AND user_id IS NOT NULL),
sfirst AS (SELECT analyticskey, formid, user_id, min(createdate) AS t FROM ks
           WHERE createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00' AND NOT EXISTS (
               SELECT 1 FROM ks o WHERE o.createdate <= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND o.analyticskey = ks.analyticskey
               AND o.formid = ks.formid AND o.user_id = ks.user_id)
           GROUP BY ALL),
st AS (SELECT analyticskey, formid, CAST(timezone('UTC', t) AS DATE) AS date, count(*) AS n FROM sfirst GROUP BY ALL),
subs AS (SELECT * FROM f WHERE eventid = 'FORM_SUBMIT' AND createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00'),
vws AS (SELECT * FROM f WHERE eventid = 'FORM_VIEW'),
pairs AS (
    SELECT s.analyticskey, s.userid, s.formid, s.form_transaction, s.createdate AS submit_at,
           CAST(floor(epoch_us(s.createdate) / 1000000) AS BIGINT) - CAST(floor(epoch_us(v.createdate) / 1000000) AS BIGINT) AS secs
    FROM subs s JOIN vws v
      ON s.analyticskey = v.analyticskey AND s.userid = v.userid AND s.formid = v.formid
     AND s.form_transaction = v.form_transaction AND s.session_id = v.session_id
),
tx AS (
    SELECT analyticskey, userid, formid, form_transaction,
           max(secs) AS secs, max(submit_at) AS submit_at
    FROM pairs GROUP BY ALL
),
ct AS (SELECT analyticskey, formid, CAST(timezone('UTC', submit_at) AS DATE) AS date, sum(secs) AS n FROM tx GROUP BY ALL),
d AS (SELECT analyticskey, formid, user_id, date, eventid FROM f WHERE user_id IS NOT NULL),
recent AS (SELECT DISTINCT analyticskey, formid, user_id FROM d WHERE date >= DATE '2024-03-31'),
past AS (
    SELECT d.* FROM d
    WHERE d.date < DATE '2024-03-31'
      AND NOT EXISTS (SELECT 1 FROM recent r WHERE r.analyticskey = d.analyticskey
                      AND r.formid = d.formid AND r.user_id = d.user_id)
),
gone AS (
    SELECT analyticskey, formid, user_id, date FROM past
    GROUP BY ALL HAVING NOT bool_or(eventid = 'FORM_SUBMIT')
),
dr AS (SELECT analyticskey, formid, date + 1 AS date, count(*) AS n FROM gone GROUP BY ALL),
u AS (
    SELECT analyticskey, formid, date, n AS views, 0 AS sessions, 0 AS started, 0 AS converted, 0 AS convertedtotaltime, 0 AS dropoffs FROM vw
    UNION ALL SELECT analyticskey, formid, date, 0, n, 0, 0, 0, 0 FROM sess
    UNION ALL SELECT analyticskey, formid, date, 0, 0, n, 0, 0, 0 FROM st
    UNION ALL SELECT analyticskey, formid, date, 0, 0, 0, n, 0, 0 FROM conv
    UNION ALL SELECT analyticskey, formid, date, 0, 0, 0, 0, n, 0 FROM ct
    UNION ALL SELECT analyticskey, formid, date, 0, 0, 0, 0, 0, n FROM dr
),
daily AS (
    SELECT analyticskey, formid, date,
           CAST(sum(views) AS BIGINT) AS views, CAST(sum(sessions) AS BIGINT) AS sessions,
           CAST(sum(started) AS BIGINT) AS started, CAST(sum(converted) AS BIGINT) AS converted,
           CAST(sum(convertedtotaltime) AS BIGINT) AS convertedtotaltime,
           CAST(sum(dropoffs) AS BIGINT) AS dropoffs
    FROM u GROUP BY ALL
)
SELECT * FROM daily
