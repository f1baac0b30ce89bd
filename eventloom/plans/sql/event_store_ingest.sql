-- Distinct events, whatever bucket they came with, counted per application and day.
WITH once AS (
    SELECT applicationid, CAST(timezone('UTC', createdate) AS DATE) AS date, min(partitionkey) AS bucket
    FROM event_log
    GROUP BY createdate, applicationid, analyticskey, eventid, clientip, list_sort(map_entries(context)),
             list_sort(map_entries(eventproperties)), userid
)
SELECT applicationid, date, count(*) AS events, min(bucket) AS first_arrival, max(bucket) AS last_arrival
FROM once GROUP BY ALL
