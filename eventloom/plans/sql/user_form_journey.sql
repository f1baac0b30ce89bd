-- Each user's first view, start and submit of each form.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', first_view_at) AS first_view_at, timezone('UTC', first_start_at) AS first_start_at, timezone('UTC', first_submit_at) AS first_submit_at) FROM (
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
SELECT analyticskey, formid, user_id,
       min(createdate) FILTER (WHERE eventid = 'FORM_VIEW') AS first_view_at,
       min(createdate) FILTER (WHERE eventid = 'FIELD_STARTED_FILLING') AS first_start_at,
       min(createdate) FILTER (WHERE eventid = 'FORM_SUBMIT') AS first_submit_at,
       count(*) FILTER (WHERE eventid = 'FORM_SUBMIT') AS submits
FROM f WHERE user_id IS NOT NULL
GROUP BY ALL
)
