-- One row per distinct event row.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', createdate) AS createdate) FROM (
SELECT DISTINCT ON (partitionkey, createdate, applicationid, analyticskey, eventid, clientip, list_sort(map_entries(context)), list_sort(map_entries(eventproperties)), userid) * FROM event_log
)
