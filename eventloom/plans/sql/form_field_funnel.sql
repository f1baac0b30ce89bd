-- Distinct users per field and for the form as a whole (null field), with those who submitted.
WITH fe AS (
    SELECT analyticskey, createdate, CAST(timezone('UTC', createdate) AS DATE) AS date, eventid, userid, partitionkey,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS formid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['userId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS user_id,
           eventproperties['fieldName'] AS field
    FROM event_log WHERE applicationid = 'forms' AND analyticskey IS NOT NULL
), f AS (SELECT * FROM fe WHERE formid IS NOT NULL AND user_id IS NOT NULL),
submits AS (SELECT DISTINCT analyticskey, formid, date, user_id FROM f WHERE eventid = 'FORM_SUBMIT'),
reached AS (
    SELECT DISTINCT analyticskey, formid, date, field, user_id FROM f
    WHERE field IS NOT NULL AND eventid IN ('FIELD_STARTED_FILLING', 'FIELD_FOCUS', 'FIELD_BLUR', 'FIELD_EMPTY',
                                            'FIELD_VALIDATION_ERROR')
    UNION ALL SELECT DISTINCT analyticskey, formid, date, NULL, user_id FROM f
)
SELECT r.analyticskey, r.formid, r.date, r.field, count(*) AS reached, count(s.user_id) AS submitted
FROM reached r LEFT JOIN submits s USING (analyticskey, formid, date, user_id)
GROUP BY ALL
