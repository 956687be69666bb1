-- Patient values longer than their target field.
WITH long AS (
  SELECT id, 'name' AS "column", length(name) AS len, 50 AS lim FROM patient
  UNION ALL SELECT id, 'surname', length(surname), 100 FROM patient
  UNION ALL SELECT id, 'second_name', length(second_name), 50 FROM patient
  UNION ALL SELECT id, 'maiden_name', length(maiden_name), 100 FROM patient
  UNION ALL SELECT id, 'email', length(email), 100 FROM patient
  UNION ALL SELECT id, 'telephone', length(telephone), 20 FROM patient
)
SELECT id, "column", CAST(len AS INT) AS length, CAST(lim AS INT) AS "limit", 'error' AS severity FROM long WHERE len > lim
