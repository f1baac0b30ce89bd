-- The twenty pages with the most arrivals (exact counts).
WITH edges AS (
    SELECT analyticskey, CAST(timezone('UTC', createdate) AS DATE) AS date,
           regexp_replace(eventproperties['referrer'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS source,
           regexp_replace(context['url'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS destination
    FROM event_log
    WHERE map_contains(context, 'url') AND map_contains(eventproperties, 'referrer')
)
SELECT destination, count(*) AS arrivals FROM edges GROUP BY ALL ORDER BY arrivals DESC, destination LIMIT 20
