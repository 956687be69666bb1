-- Visit versions created more than 30 calendar days after the visit date; unparsable stamps are left out.
WITH v AS (SELECT DISTINCT id, last_revision, created, date FROM visit),
t AS (
  SELECT id, last_revision,
         CASE WHEN coalesce(regexp_matches(date, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$'), false)
              THEN try_cast(substr(date, 1, 10) || ' ' || CASE WHEN length(date) > 10 THEN substr(date, 12, 8) ELSE '00:00:00' END AS TIMESTAMP)
         END AS date_ts,
         CASE WHEN coalesce(regexp_matches(created, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$'), false)
              THEN try_cast(substr(created, 1, 10) || ' ' || CASE WHEN length(created) > 10 THEN substr(created, 12, 8) ELSE '00:00:00' END AS TIMESTAMP)
         END AS created_ts
  FROM v
)
SELECT id, last_revision, date_ts, created_ts, date_diff('day', CAST(date_ts AS DATE), CAST(created_ts AS DATE)) AS days_late
FROM t
WHERE date_diff('day', CAST(date_ts AS DATE), CAST(created_ts AS DATE)) > 30
