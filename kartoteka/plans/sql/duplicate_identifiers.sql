-- Trimmed national IDs and licence numbers held by two or more row ids of one table.
WITH v AS (
  SELECT DISTINCT 'patient' AS source, 'pesel' AS "column", regexp_replace(pesel, '^\s+|\s+$', '', 'g') AS value, id FROM patient
  WHERE NOT (pesel IS NULL OR regexp_matches(pesel, '^\s*$'))
  UNION SELECT 'person', 'pesel', regexp_replace(pesel, '^\s+|\s+$', '', 'g'), id FROM person
  WHERE NOT (pesel IS NULL OR regexp_matches(pesel, '^\s*$'))
  UNION SELECT 'person', 'pwz', regexp_replace(pwz, '^\s+|\s+$', '', 'g'), id FROM person
  WHERE NOT (pwz IS NULL OR regexp_matches(pwz, '^\s*$'))
)
SELECT source, "column", value, list(id ORDER BY id) AS ids, CAST(count(*) AS INT) AS n
FROM v GROUP BY source, "column", value HAVING count(*) >= 2
