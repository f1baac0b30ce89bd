-- Every cohort joined to every week from its own to the newest, and to the people seen then.
WITH weeks AS (
    SELECT analyticskey, userid, CAST(date_trunc('week', timezone('UTC', createdate)) AS DATE) AS week FROM event_log
), seen AS (SELECT DISTINCT * FROM weeks WHERE analyticskey IS NOT NULL AND userid IS NOT NULL),
people AS (SELECT analyticskey, userid, min(week) AS cohort_week FROM seen GROUP BY ALL),
cohorts AS (
    SELECT analyticskey, cohort_week, count(*) AS people,
           unnest(range(0, date_diff('day', cohort_week, (SELECT max(week) FROM weeks)) // 7 + 1)) AS weeks_later
    FROM people GROUP BY analyticskey, cohort_week
), back AS (
    SELECT analyticskey, cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_later, count(*) AS returned
    FROM people JOIN seen USING (analyticskey, userid) GROUP BY ALL
)
SELECT analyticskey, cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, people,
       coalesce(returned, 0) AS returned, coalesce(returned, 0) / people AS share
FROM cohorts LEFT JOIN back USING (analyticskey, cohort_week, weeks_later)
