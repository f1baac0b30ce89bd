-- The field report recomputed over the whole log, plus stored rows whose key it lacks.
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
), f AS (SELECT * FROM fe WHERE formid IS NOT NULL), inter AS (
    SELECT analyticskey, formid, field_name AS field, date, count(*) AS interactions,
           CAST(coalesce(sum(interaction_time), 0) AS DOUBLE) AS totaltime
    FROM f WHERE eventid = 'FIELD_BLUR' AND createdate > TIMESTAMPTZ '1900-01-01 00:00:00+00' AND field_name IS NOT NULL
    GROUP BY ALL
),
conv AS (SELECT analyticskey, formid, date, count(*) AS converted FROM f
         WHERE eventid = 'FORM_SUBMIT' AND createdate > TIMESTAMPTZ '1900-01-01 00:00:00+00' GROUP BY ALL),
fd AS (SELECT i.analyticskey, i.formid, i.field, i.date, i.interactions, i.totaltime,
       CAST(0 AS BIGINT) AS empty,
       CAST(coalesce(i.interactions - c.converted, 0) AS BIGINT) AS refilled,
       CAST(0 AS BIGINT) AS dropoffs
FROM inter i LEFT JOIN conv c USING (analyticskey, formid, date))
SELECT * FROM fd
UNION ALL
SELECT s.* FROM stored_field_daily s
WHERE NOT EXISTS (SELECT 1 FROM fd d WHERE d.analyticskey = s.analyticskey AND d.formid = s.formid
                  AND d.field = s.field AND d.date = s.date)
