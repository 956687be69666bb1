-- Start and end of each visit version from its date and its start and end times.
WITH v AS (SELECT DISTINCT id, last_revision, date, timeFrom, timeTo FROM visit),
p AS (
  SELECT id, last_revision,
         CASE WHEN coalesce(regexp_matches(date, '^\d{4}-\d{2}-\d{2}$'), false) AND try_cast(date AS DATE) IS NOT NULL
              THEN date END AS day,
         regexp_replace(timeFrom, '^\s+|\s+$', '', 'g') AS tf, regexp_replace(timeTo, '^\s+|\s+$', '', 'g') AS tt,
         (timeFrom IS NULL OR regexp_matches(timeFrom, '^\s*$')) AS tf_blank,
         (timeTo IS NULL OR regexp_matches(timeTo, '^\s*$')) AS tt_blank
  FROM v
),
c AS (
  SELECT *,
    CASE WHEN regexp_matches(tf, '^(\d{1,2}:\d{2}|\d{2}:\d{2}:\d{2})$')
              AND CAST(split_part(tf, ':', 1) AS INT) <= 23 AND CAST(split_part(tf, ':', 2) AS INT) <= 59
              AND coalesce(try_cast(nullif(split_part(tf, ':', 3), '') AS INT), 0) <= 59
         THEN lpad(split_part(tf, ':', 1), 2, '0') || ':' || split_part(tf, ':', 2) || ':' || coalesce(nullif(split_part(tf, ':', 3), ''), '00') END AS tf_ok,
    CASE WHEN regexp_matches(tt, '^(\d{1,2}:\d{2}|\d{2}:\d{2}:\d{2})$')
              AND CAST(split_part(tt, ':', 1) AS INT) <= 23 AND CAST(split_part(tt, ':', 2) AS INT) <= 59
              AND coalesce(try_cast(nullif(split_part(tt, ':', 3), '') AS INT), 0) <= 59
         THEN lpad(split_part(tt, ':', 1), 2, '0') || ':' || split_part(tt, ':', 2) || ':' || coalesce(nullif(split_part(tt, ':', 3), ''), '00') END AS tt_ok
  FROM p
)
SELECT id, last_revision,
       day || ' ' || CASE WHEN tf_blank THEN '00:00:00' ELSE tf_ok END AS "start",
       day || ' ' || CASE WHEN tt_blank THEN NULL ELSE tt_ok END AS "end",
       (day || ' ' || CASE WHEN tt_blank THEN NULL ELSE tt_ok END) IS NULL AS end_missing
FROM c
