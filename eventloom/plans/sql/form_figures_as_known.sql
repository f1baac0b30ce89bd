-- Views and submits of a day that had arrived by each day on which one of them arrived.
WITH fe AS (
    SELECT analyticskey, createdate, CAST(timezone('UTC', createdate) AS DATE) AS date, eventid, userid, partitionkey,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS formid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['userId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS user_id,
           eventproperties['fieldName'] AS field
    FROM event_log WHERE applicationid = 'forms' AND analyticskey IS NOT NULL
), f AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(partitionkey[1:10], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), '') AS DATE) AS known_on
    FROM fe WHERE formid IS NOT NULL AND eventid IN ('FORM_VIEW', 'FORM_SUBMIT')
), runs AS (SELECT DISTINCT analyticskey, formid, date, known_on FROM f WHERE known_on IS NOT NULL)
SELECT r.analyticskey, r.formid, r.date, r.known_on, count(*) FILTER (eventid = 'FORM_VIEW') AS sessions,
       count(*) FILTER (eventid = 'FORM_SUBMIT') AS converted
FROM runs r JOIN f ON r.analyticskey = f.analyticskey AND r.formid = f.formid AND r.date = f.date
                  AND f.known_on <= r.known_on
GROUP BY ALL
