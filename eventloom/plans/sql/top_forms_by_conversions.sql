-- Each tenant's five most submitted forms after the cutoff.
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
t AS (SELECT analyticskey, formid, count(*) AS converted FROM f
      WHERE eventid = 'FORM_SUBMIT' AND createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY analyticskey ORDER BY converted DESC, formid) AS rank FROM t)
SELECT analyticskey, CAST(rank AS INTEGER) AS rank, formid, converted FROM r WHERE rank <= 5
