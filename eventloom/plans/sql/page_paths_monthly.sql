-- Edges per month of their event.
SELECT CAST(date_trunc('month', timezone('UTC', createdate)) AS DATE) AS month,
       regexp_replace(eventproperties['referrer'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS source,
       regexp_replace(context['url'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS destination,
       count(*) AS total
FROM event_log
WHERE map_contains(context, 'url') AND map_contains(eventproperties, 'referrer')
GROUP BY ALL
