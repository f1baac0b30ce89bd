-- Stored definitions marked deleted.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', changed_at) AS changed_at) FROM (
SELECT * FROM stored_definitions WHERE deleted
)
