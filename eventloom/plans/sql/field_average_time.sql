-- Interactions, time and average time of each field over the whole period.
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
), f AS (SELECT * FROM fe WHERE formid IS NOT NULL), avg AS (
    SELECT analyticskey, formid, field_name AS field, count(*) AS interactions,
           CAST(coalesce(sum(interaction_time), 0) AS DOUBLE) AS totaltime
    FROM f WHERE eventid = 'FIELD_BLUR' AND createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00' AND field_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, totaltime / interactions AS avg_time FROM avg
