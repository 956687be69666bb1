-- Visit date and stamps as timestamps to the second; blank or unparsable gives NULL.
WITH v AS (SELECT DISTINCT id, last_revision, created, date FROM visit),
t AS (
  SELECT id, last_revision, x.name, x.val,
         CASE WHEN coalesce(regexp_matches(x.val, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$'), false)
              THEN try_cast(substr(x.val, 1, 10) || ' ' || CASE WHEN length(x.val) > 10 THEN substr(x.val, 12, 8) ELSE '00:00:00' END AS TIMESTAMP)
         END AS ts
  FROM v, (SELECT unnest([{'name': 'created', 'val': created}, {'name': 'revision', 'val': last_revision},
                          {'name': 'date', 'val': date}], recursive := true)) x
)
SELECT id, last_revision,
       max(ts) FILTER (WHERE name = 'created') AS created_ts,
       max(ts) FILTER (WHERE name = 'revision') AS revision_ts,
       max(ts) FILTER (WHERE name = 'date') AS date_ts
FROM t GROUP BY id, last_revision
