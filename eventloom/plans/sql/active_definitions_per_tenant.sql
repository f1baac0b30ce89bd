-- Definitions per tenant: all, active, deleted.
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
), chg AS (
    SELECT analyticskey, processid, eventid AS change, title, active,
           eventid = 'DEFINITION_REMOVE' AS deleted, changed_at
    FROM we
    WHERE eventid IN ('DEFINITION_CREATE', 'DEFINITION_UPDATE', 'DEFINITION_REMOVE')
      AND analyticskey IS NOT NULL AND processid IS NOT NULL
), state AS (
    SELECT analyticskey, processid, active, deleted, title, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY analyticskey, processid
                                     ORDER BY changed_at DESC, CASE change WHEN 'DEFINITION_REMOVE' THEN 0 WHEN 'DEFINITION_UPDATE' THEN 1 ELSE 2 END, title ASC NULLS LAST,
                                              active ASC NULLS LAST) AS rn
        FROM chg WHERE changed_at IS NOT NULL) WHERE rn = 1
)
SELECT analyticskey, count(*) AS definitions,
       count(*) FILTER (WHERE active AND NOT deleted) AS active,
       count(*) FILTER (WHERE deleted) AS deleted
FROM state GROUP BY ALL
