-- Forms events after the cutoff.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', createdate) AS createdate) FROM (
SELECT * FROM event_log WHERE applicationid = 'forms' AND createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00'
)
