-- Form views per form in one-hour windows sliding every five minutes.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', window_start) AS window_start) FROM (
WITH v AS (
    SELECT analyticskey, TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS formid,
           CAST(floor(epoch_us(createdate) / 300000000) AS BIGINT) AS slot
    FROM event_log
    WHERE applicationid = 'forms' AND analyticskey IS NOT NULL AND eventid = 'FORM_VIEW'
)
SELECT analyticskey, formid, make_timestamptz((slot - k) * 300000000) AS window_start, count(*) AS views
FROM v, range(12) t(k)
WHERE formid IS NOT NULL
GROUP BY ALL
)
