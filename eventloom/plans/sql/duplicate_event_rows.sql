-- Rows and surplus copies of identical rows per application and day.
WITH g AS (SELECT applicationid, CAST(timezone('UTC', createdate) AS DATE) AS date, count(*) AS k FROM event_log GROUP BY partitionkey, createdate, applicationid, analyticskey, eventid, clientip, list_sort(map_entries(context)), list_sort(map_entries(eventproperties)), userid)
SELECT applicationid, date, CAST(sum(k) AS BIGINT) AS rows, CAST(sum(k - 1) AS BIGINT) AS surplus FROM g GROUP BY ALL
