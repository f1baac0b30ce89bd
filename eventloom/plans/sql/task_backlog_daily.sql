-- Every task joined to every midnight at which it was open.
WITH tasks AS (
    SELECT tasktokenid,
           min({'at': createdate, 'message': messageid, 'analyticskey': analyticskey,
                'processversionid': processversionid, 'taskid': taskid}) FILTER (eventid = 'TASK_CREATE') AS begun,
           min(createdate) FILTER (eventid IN ('TASK_COMPLETE', 'TASK_REMOVE')) AS ended
    FROM task_log GROUP BY tasktokenid
), days AS (
    SELECT CAST(unnest(generate_series(min(CAST(timezone('UTC', createdate) AS DATE)),
                                       max(CAST(timezone('UTC', createdate) AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date
    FROM task_log
), midnights AS (SELECT date, timezone('UTC', CAST(date + 1 AS TIMESTAMP)) AS midnight FROM days)
SELECT begun.analyticskey AS analyticskey, begun.processversionid AS processversionid, begun.taskid AS taskid,
       date, count(*) AS open,
       CAST(floor(date_diff('microsecond', min(begun.at), min(midnight)) / 1000000) AS BIGINT) AS oldest_seconds
FROM tasks JOIN midnights ON begun.at < midnight AND (ended IS NULL OR ended >= midnight)
GROUP BY ALL
