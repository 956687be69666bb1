-- Deceased flag from the active flag, with the date of death when deceased.
WITH t AS (
  SELECT id, deceased_date AS d,
         CASE WHEN lower(regexp_replace(is_active, '^\s+|\s+$', '', 'g')) = 'false' THEN '1' ELSE '0' END AS deceased
  FROM patient
), r AS (
  SELECT id, deceased,
    CASE WHEN deceased = '1' AND coalesce(regexp_matches(d, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$'), false)
              AND try_cast(substr(d, 1, 10) || ' ' || CASE WHEN length(d) > 10 THEN substr(d, 12, 8) ELSE '00:00:00' END AS TIMESTAMP) IS NOT NULL
         THEN substr(d, 1, 10) || ' ' || CASE WHEN length(d) > 10 THEN substr(d, 12, 8) ELSE '00:00:00' END END AS death_date
  FROM t
)
SELECT id, deceased, death_date, deceased = '1' AND death_date IS NULL AS missing_date FROM r
