-- Rows, late rows (two hours or more) and the largest lateness per application and day.
WITH l AS (
    SELECT applicationid, CAST(timezone('UTC', createdate) AS DATE) AS date,
           CAST((epoch_us(CAST(strptime(substr(partitionkey, 1, 13), '%Y-%m-%d %H') AS TIMESTAMP))
                 - epoch_us(date_trunc('hour', timezone('UTC', createdate)))) / 3600000000 AS BIGINT) AS lateness
    FROM event_log
)
SELECT applicationid, date, count(*) AS rows, count(*) FILTER (WHERE lateness >= 2) AS late,
       max(lateness) AS max_lateness
FROM l GROUP BY ALL
