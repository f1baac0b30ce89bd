-- The twenty most common three-page runs within visits.
WITH ve AS (
    SELECT analyticskey, context['sessionId'] AS session_id, createdate, regexp_replace(context['url'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url
    FROM event_log
    WHERE applicationid = 'pages' AND analyticskey IS NOT NULL AND map_contains(context, 'sessionId')
),
t AS (
    SELECT url AS first_page,
           lead(url, 1) OVER w AS second_page, lead(url, 2) OVER w AS third_page
    FROM ve WHERE url IS NOT NULL
    WINDOW w AS (PARTITION BY analyticskey, session_id ORDER BY createdate, url)
),
c AS (SELECT first_page, second_page, third_page, count(*) AS journeys FROM t
      WHERE third_page IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY journeys DESC, first_page, second_page, third_page) AS INTEGER) AS rank,
       first_page, second_page, third_page, journeys
FROM c ORDER BY journeys DESC, first_page, second_page, third_page LIMIT 20
