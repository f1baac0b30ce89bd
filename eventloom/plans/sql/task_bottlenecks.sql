-- The three slowest tasks of each version by average duration.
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
), task AS (
    SELECT analyticskey, date, processversionid, taskid, name, count(*) AS total,
           CAST(trunc(coalesce(sum(duration), 0)) AS BIGINT) AS totalduration
    FROM we
    WHERE eventid = 'TASK_COMPLETE' AND analyticskey IS NOT NULL AND processversionid IS NOT NULL
      AND taskid IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
t AS (SELECT analyticskey, processversionid, taskid, name, sum(total) AS total,
             sum(totalduration) / sum(total) AS avg_duration FROM task GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY analyticskey, processversionid
                                   ORDER BY avg_duration DESC, taskid, name ASC NULLS LAST) AS rank FROM t)
SELECT analyticskey, processversionid, CAST(rank AS INTEGER) AS rank, taskid, name, total, avg_duration
FROM r WHERE rank <= 3
