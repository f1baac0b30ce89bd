-- Each assignment with the next one of its task, looked up by a correlated search.
WITH messages AS (SELECT DISTINCT * FROM task_log),
ends AS (
    SELECT tasktokenid, min(createdate) AS ended FROM messages
    WHERE eventid IN ('TASK_COMPLETE', 'TASK_REMOVE') GROUP BY tasktokenid
), assigned AS (
    SELECT m.*, e.ended,
           EXISTS (SELECT 1 FROM messages c WHERE c.tasktokenid = m.tasktokenid AND c.eventid = 'TASK_COMPLETE'
                   AND c.createdate = e.ended) AS complete
    FROM messages m LEFT JOIN ends e USING (tasktokenid)
    WHERE m.eventid = 'TASK_ASSIGN' AND m.assigneeid IS NOT NULL AND (e.ended IS NULL OR m.createdate < e.ended)
), holds AS (
    SELECT a.*, (SELECT min({'at': b.createdate, 'message': b.messageid, 'who': b.assigneeid}) FROM assigned b
                 WHERE b.tasktokenid = a.tasktokenid
                   AND (b.createdate > a.createdate OR b.createdate = a.createdate AND b.messageid > a.messageid)) AS next
    FROM assigned a
)
SELECT analyticskey, assigneeid, count(DISTINCT tasktokenid) AS tasks,
       count(*) FILTER (next IS NULL AND ended IS NOT NULL AND complete) AS completed,
       count(*) FILTER (next IS NOT NULL AND next.who != assigneeid) AS passed_on,
       count(*) FILTER (next IS NULL AND ended IS NULL) AS still_held,
       CAST(sum(date_diff('microsecond', createdate,
           coalesce(next.at, ended, (SELECT max(createdate) FROM task_log)))) // 1000000 AS BIGINT) AS held_seconds
FROM holds GROUP BY ALL
