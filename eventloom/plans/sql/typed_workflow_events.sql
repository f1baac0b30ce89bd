-- Workflow events with typed payload columns.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', createdate) AS createdate, timezone('UTC', changed_at) AS changed_at) FROM (
WITH we AS (
    SELECT analyticskey, createdate, eventid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['date'], '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]|$)', 1), '') AS DATE) AS date,
           CASE WHEN regexp_matches(eventproperties['date'], '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(CASE WHEN regexp_matches(eventproperties['date'], '(?:[Zz]|[+-][0-9]{2}:[0-9]{2})$')
                                   THEN eventproperties['date'] ELSE eventproperties['date'] || 'Z' END AS TIMESTAMPTZ) END AS changed_at,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['definitionId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS processid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['definitionVersionId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS processversionid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['taskId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS taskid,
           eventproperties['name'] AS name,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['duration'], '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(38,18)) AS duration,
           eventproperties['title'] AS title,
           CASE lower(eventproperties['active']) WHEN 'true' THEN true WHEN 'false' THEN false END AS active
    FROM event_log WHERE applicationid = 'workflow'
)
SELECT analyticskey, createdate, eventid, date, changed_at, processid, processversionid, taskid, name, duration, title, active FROM we
)
