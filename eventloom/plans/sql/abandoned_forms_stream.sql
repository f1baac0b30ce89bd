-- People whose latest event of a form lies before the log's last day, on a day without a submit.
WITH fe AS (
    SELECT analyticskey, createdate, CAST(timezone('UTC', createdate) AS DATE) AS date, eventid, userid, partitionkey,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS formid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['userId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS user_id,
           eventproperties['fieldName'] AS field
    FROM event_log WHERE applicationid = 'forms' AND analyticskey IS NOT NULL
), f AS (SELECT * FROM fe WHERE formid IS NOT NULL AND user_id IS NOT NULL),
people AS (SELECT analyticskey, formid, user_id, max(createdate) AS last_active_at, max(date) AS last_date
           FROM f GROUP BY ALL),
today AS (SELECT max(CAST(timezone('UTC', createdate) AS DATE)) AS today FROM event_log)
SELECT analyticskey, formid, user_id, last_active_at, CAST(today - last_date AS INTEGER) AS idle_days
FROM people p, today
WHERE last_date < today AND NOT EXISTS (
    SELECT 1 FROM f WHERE f.analyticskey = p.analyticskey AND f.formid = p.formid AND f.user_id = p.user_id
                      AND f.date = p.last_date AND eventid = 'FORM_SUBMIT')
