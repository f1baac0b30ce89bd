-- The event log as stored.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', createdate) AS createdate) FROM (
SELECT * FROM event_log
)
