-- Events per tenant, application and epoch-aligned five-minute window.
-- Times are returned as UTC wall-clock timestamps.
SELECT * REPLACE (timezone('UTC', window_start) AS window_start) FROM (
SELECT analyticskey, applicationid,
       make_timestamptz(CAST(floor(epoch_us(createdate) / 300000000) AS BIGINT) * 300000000) AS window_start,
       count(*) AS events
FROM event_log GROUP BY ALL
)
