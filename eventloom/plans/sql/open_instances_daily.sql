-- Running balance of open instances per version.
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
), proc AS (
    SELECT analyticskey, date, processid, processversionid,
           count(*) FILTER (WHERE eventid = 'INSTANCE_COMPLETE') AS totalcompleted,
           CAST(trunc(coalesce(sum(duration) FILTER (WHERE eventid = 'INSTANCE_COMPLETE'), 0)) AS BIGINT) AS totalduration,
           count(*) FILTER (WHERE eventid = 'INSTANCE_REMOVE') AS totalremoved,
           count(*) FILTER (WHERE eventid = 'INSTANCE_CREATE') AS totalstarted
    FROM we
    WHERE eventid IN ('INSTANCE_CREATE', 'INSTANCE_COMPLETE', 'INSTANCE_REMOVE')
      AND analyticskey IS NOT NULL AND processid IS NOT NULL AND processversionid IS NOT NULL
      AND date IS NOT NULL
    GROUP BY ALL
)
SELECT analyticskey, date, processid, processversionid,
       CAST(sum(totalstarted - totalcompleted - totalremoved) OVER (
           PARTITION BY analyticskey, processid, processversionid ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS open
FROM proc
