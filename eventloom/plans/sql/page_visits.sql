-- Views, first and last time, entry and exit page of each visit.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', first_at) AS first_at, timezone('UTC', last_at) AS last_at) FROM (
WITH ve AS (
    SELECT analyticskey, context['sessionId'] AS session_id, createdate, regexp_replace(context['url'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url
    FROM event_log
    WHERE applicationid = 'pages' AND analyticskey IS NOT NULL AND map_contains(context, 'sessionId')
)
SELECT analyticskey, session_id, count(*) AS views, min(createdate) AS first_at, max(createdate) AS last_at,
       arg_min(url, (createdate, url)) FILTER (WHERE url IS NOT NULL) AS entry_url,
       arg_max(url, (createdate, url)) FILTER (WHERE url IS NOT NULL) AS exit_url
FROM ve GROUP BY ALL
)
