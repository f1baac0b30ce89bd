-- Edge counts per tenant and day.
WITH edges AS (
    SELECT analyticskey, CAST(timezone('UTC', createdate) AS DATE) AS date,
           regexp_replace(eventproperties['referrer'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS source,
           regexp_replace(context['url'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS destination
    FROM event_log
    WHERE map_contains(context, 'url') AND map_contains(eventproperties, 'referrer')
)
SELECT analyticskey, date, source, destination, count(*) AS total FROM edges WHERE analyticskey IS NOT NULL GROUP BY ALL
