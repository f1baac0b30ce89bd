-- Form and workflow rows failing a check, with the first failed check.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', createdate) AS createdate) FROM (
WITH r AS (
    SELECT *, CASE
        WHEN analyticskey IS NULL THEN 'no_tenant'
        WHEN applicationid = 'forms' AND eventid NOT IN ('FORM_VIEW', 'FORM_SUBMIT', 'FIELD_STARTED_FILLING', 'FIELD_BLUR', 'FIELD_FOCUS', 'FIELD_EMPTY', 'FIELD_LOADED', 'FIELD_VALIDATION_ERROR', 'FORM_PAGE_SHOW', 'FORM_PAGE_HIDE', 'FORM_VALIDATION_ERROR') THEN 'unknown_type'
        WHEN applicationid = 'workflow' AND eventid NOT IN ('INSTANCE_CREATE', 'INSTANCE_COMPLETE', 'INSTANCE_REMOVE', 'TASK_COMPLETE', 'DEFINITION_CREATE', 'DEFINITION_UPDATE', 'DEFINITION_REMOVE') THEN 'unknown_type'
        WHEN applicationid = 'forms' AND TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN 'bad_form_id'
        WHEN applicationid = 'workflow'
             AND NOT coalesce(regexp_matches(eventproperties['date'], '^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|$)'), false)
             THEN 'bad_date'
        WHEN applicationid = 'workflow' AND (eventid IN ('INSTANCE_CREATE', 'INSTANCE_COMPLETE', 'INSTANCE_REMOVE') OR eventid IN ('DEFINITION_CREATE', 'DEFINITION_UPDATE', 'DEFINITION_REMOVE'))
             AND TRY_CAST(NULLIF(regexp_extract(eventproperties['definitionId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN 'bad_definition'
        WHEN applicationid = 'workflow' AND (eventid IN ('INSTANCE_CREATE', 'INSTANCE_COMPLETE', 'INSTANCE_REMOVE') OR eventid = 'TASK_COMPLETE')
             AND TRY_CAST(NULLIF(regexp_extract(eventproperties['definitionVersionId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN 'bad_version'
        WHEN applicationid = 'workflow' AND eventid = 'TASK_COMPLETE'
             AND TRY_CAST(NULLIF(regexp_extract(eventproperties['taskId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN 'bad_task'
    END AS reason
    FROM event_log WHERE applicationid IN ('forms', 'workflow')
)
SELECT * FROM r WHERE reason IS NOT NULL
)
