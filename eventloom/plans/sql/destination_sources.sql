-- Where the arrivals at one page came from.
WITH edges AS (
    SELECT analyticskey, CAST(timezone('UTC', createdate) AS DATE) AS date,
           regexp_replace(eventproperties['referrer'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS source,
           regexp_replace(context['url'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS destination
    FROM event_log
    WHERE map_contains(context, 'url') AND map_contains(eventproperties, 'referrer')
), paths AS (SELECT source, destination, count(*) AS total FROM edges GROUP BY ALL)
SELECT source, total FROM paths WHERE destination = 'https://www.ulvaren.example/web/ulvaren/home'
