-- Users whose first FIELD_STARTED_FILLING of a form falls after the cutoff, by that day (tenant history).
WITH fe AS (
    SELECT analyticskey, createdate, CAST(timezone('UTC', createdate) AS DATE) AS date, eventid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['formId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS formid,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['userId'], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS user_id,
           userid,
           eventproperties['formTransaction'] AS form_transaction,
           context['sessionId'] AS session_id,
           eventproperties['fieldName'] AS field_name,
           TRY_CAST(NULLIF(regexp_extract(eventproperties['interactionTime'], '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(38,18)) AS interaction_time
    FROM event_log
    WHERE applicationid = 'forms' AND analyticskey IS NOT NULL
), f AS (SELECT * FROM fe WHERE formid IS NOT NULL),
k AS (SELECT * FROM f WHERE eventid = 'FIELD_STARTED_FILLING' AND user_id IS NOT NULL),
new AS (SELECT * FROM k WHERE createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00'),
old AS (SELECT * FROM k WHERE createdate <= TIMESTAMPTZ '2024-03-01 00:00:00+00'),
kept AS (
    SELECT n.* FROM new n
    WHERE NOT EXISTS (SELECT 1 FROM old o
                      WHERE o.analyticskey = n.analyticskey AND o.formid = n.formid AND o.user_id = n.user_id)
),
firsts AS (SELECT analyticskey, formid, user_id, min(createdate) AS t FROM kept GROUP BY ALL)
SELECT analyticskey, formid, CAST(timezone('UTC', t) AS DATE) AS date, count(*) AS started
FROM firsts GROUP BY ALL
