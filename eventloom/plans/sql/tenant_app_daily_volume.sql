-- Events per tenant, application and day.
SELECT analyticskey, applicationid, CAST(timezone('UTC', createdate) AS DATE) AS date, count(*) AS events FROM event_log GROUP BY ALL
