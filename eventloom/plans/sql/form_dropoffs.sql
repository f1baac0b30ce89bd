-- Users active on a past day without a submit that day, absent since; booked the day after.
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
)
SELECT analyticskey, formid, date + 1 AS date, count(*) AS dropoffs
FROM gone GROUP BY ALL
