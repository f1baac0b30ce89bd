-- Arrivals at each page from outside its site.
WITH edges AS (
    SELECT analyticskey, CAST(timezone('UTC', createdate) AS DATE) AS date,
           regexp_replace(eventproperties['referrer'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS source,
           regexp_replace(context['url'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS destination
    FROM event_log
    WHERE map_contains(context, 'url') AND map_contains(eventproperties, 'referrer')
)
SELECT destination, count(*) AS entries FROM edges
WHERE source = '' OR NOT contains(source, '://') OR lower(regexp_extract(source, '(?s)^.*?://([^/?#]*)', 1)) <> lower(regexp_extract(destination, '(?s)^.*?://([^/?#]*)', 1))
GROUP BY ALL
