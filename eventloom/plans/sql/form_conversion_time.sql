-- Transaction seconds from view to submit (the literal pair join), summed per form and day.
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
subs AS (SELECT * FROM f WHERE eventid = 'FORM_SUBMIT' AND createdate > TIMESTAMPTZ '2024-03-01 00:00:00+00'),
vws AS (SELECT * FROM f WHERE eventid = 'FORM_VIEW'),
pairs AS (
    SELECT s.analyticskey, s.userid, s.formid, s.form_transaction, s.createdate AS submit_at,
           CAST(floor(epoch_us(s.createdate) / 1000000) AS BIGINT) - CAST(floor(epoch_us(v.createdate) / 1000000) AS BIGINT) AS secs
    FROM subs s JOIN vws v
      ON s.analyticskey = v.analyticskey AND s.userid = v.userid AND s.formid = v.formid
     AND s.form_transaction = v.form_transaction AND s.session_id = v.session_id
),
tx AS (
    SELECT analyticskey, userid, formid, form_transaction,
           max(secs) AS secs, max(submit_at) AS submit_at
    FROM pairs GROUP BY ALL
)
SELECT analyticskey, formid, CAST(timezone('UTC', submit_at) AS DATE) AS date,
       CAST(sum(secs) AS BIGINT) AS convertedtotaltime
FROM tx GROUP BY ALL
