-- Form events of the eleven known types with typed payload columns.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', createdate) AS createdate) FROM (
SELECT analyticskey, createdate, CAST(timezone('UTC', createdate) AS DATE) AS date, eventid,
       TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS formid,
       TRY_CAST(NULLIF(regexp_extract(eventproperties['userId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS user_id,
       userid,
       eventproperties['formTransaction'] AS form_transaction,
       context['sessionId'] AS session_id,
       eventproperties['fieldName'] AS field_name,
       CAST(TRY_CAST(NULLIF(regexp_extract(eventproperties['interactionTime'], '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(38,18)) AS DOUBLE) AS interaction_time
FROM event_log
WHERE applicationid = 'forms'
  AND eventid IN ('FORM_VIEW', 'FORM_SUBMIT', 'FIELD_STARTED_FILLING', 'FIELD_BLUR', 'FIELD_FOCUS',
                  'FIELD_EMPTY', 'FIELD_LOADED', 'FIELD_VALIDATION_ERROR', 'FORM_PAGE_SHOW',
                  'FORM_PAGE_HIDE', 'FORM_VALIDATION_ERROR')
)
