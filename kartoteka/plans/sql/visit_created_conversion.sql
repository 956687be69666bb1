-- Creation stamps rendered to the second, the run time standing in for blank or unparsable ones.
WITH v AS (
  SELECT DISTINCT id, last_revision, created,
         CASE WHEN coalesce(regexp_matches(created, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$'), false)
              THEN substr(created, 1, 10) || ' ' || CASE WHEN length(created) > 10 THEN substr(created, 12, 8) ELSE '00:00:00' END
         END AS txt
  FROM visit
), r AS (
  SELECT *, CASE WHEN try_cast(txt AS TIMESTAMP) IS NOT NULL THEN txt END AS rendered FROM v
)
SELECT id, last_revision, coalesce(rendered, '2025-01-01 00:00:00') AS created_ts,
       rendered IS NULL AS from_run_ts,
       NOT (created IS NULL OR regexp_matches(created, '^\s*$')) AND rendered IS NULL AS failed
FROM r
