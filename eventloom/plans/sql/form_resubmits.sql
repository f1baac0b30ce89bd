-- Transactions submitted more than once.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', first_submit_at) AS first_submit_at, timezone('UTC', last_submit_at) AS last_submit_at) FROM (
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
), f AS (SELECT * FROM fe WHERE formid IS NOT NULL)
SELECT analyticskey, formid, form_transaction, count(*) AS submits,
       min(createdate) AS first_submit_at, max(createdate) AS last_submit_at,
       count(DISTINCT date) AS days
FROM f WHERE eventid = 'FORM_SUBMIT' AND form_transaction IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
)
