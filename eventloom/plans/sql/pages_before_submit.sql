-- Submits per form and the latest page that the same user viewed at or before each.
WITH fe AS (
    SELECT analyticskey, createdate, CAST(timezone('UTC', createdate) AS DATE) AS date, eventid, userid, partitionkey,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS formid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['userId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS user_id,
           eventproperties['fieldName'] AS field
    FROM event_log WHERE applicationid = 'forms' AND analyticskey IS NOT NULL
), pages AS (
    SELECT analyticskey, userid, createdate,
           min(regexp_replace(context['url'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS page
    FROM event_log
    WHERE applicationid = 'pages' AND context['url'] IS NOT NULL AND analyticskey IS NOT NULL AND userid IS NOT NULL
    GROUP BY ALL
)
SELECT s.analyticskey, s.formid, p.page, count(*) AS submits
FROM (SELECT * FROM fe WHERE formid IS NOT NULL AND userid IS NOT NULL AND eventid = 'FORM_SUBMIT') s
ASOF LEFT JOIN pages p ON s.analyticskey = p.analyticskey AND s.userid = p.userid AND s.createdate >= p.createdate
GROUP BY ALL
