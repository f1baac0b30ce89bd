-- Activity sessions of visits split by 30 minutes without events.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end) FROM (
WITH e AS (
    SELECT analyticskey, context['sessionId'] AS session_id, createdate
    FROM event_log
    WHERE applicationid = 'pages' AND analyticskey IS NOT NULL AND map_contains(context, 'sessionId')
),
g AS (
    SELECT *, CASE WHEN lag(createdate) OVER w IS NULL
                     OR createdate >= lag(createdate) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
    FROM e WINDOW w AS (PARTITION BY analyticskey, session_id ORDER BY createdate)
),
n AS (SELECT *, sum(new) OVER (PARTITION BY analyticskey, session_id ORDER BY createdate, new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT analyticskey, session_id, min(createdate) AS window_start,
       max(createdate) + INTERVAL 30 MINUTE AS window_end, count(*) AS views
FROM n GROUP BY analyticskey, session_id, sid
)
