-- Unsubmitted transactions booked on the last field they touched (ties to the greater name).
WITH fe AS (
    SELECT analyticskey, createdate, CAST(timezone('UTC', createdate) AS DATE) AS date, eventid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS formid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['userId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS user_id,
           eventproperties['formTransaction'] AS form_transaction,
           eventproperties['fieldName'] AS field_name
    FROM event_log WHERE applicationid = 'forms' AND analyticskey IS NOT NULL
),
u AS (SELECT * FROM fe WHERE formid IS NOT NULL AND user_id IS NOT NULL AND form_transaction IS NOT NULL),
t AS (
    SELECT analyticskey, formid, user_id, form_transaction,
           bool_or(eventid = 'FORM_SUBMIT') AS submitted,
           arg_max(field_name, (createdate, field_name)) FILTER (WHERE field_name IS NOT NULL) AS field,
           arg_max(date, (createdate, field_name)) FILTER (WHERE field_name IS NOT NULL) AS date
    FROM u GROUP BY ALL
)
SELECT analyticskey, formid, field, date, count(*) AS dropoffs
FROM t WHERE NOT submitted AND field IS NOT NULL GROUP BY ALL
