-- Non-blank national IDs of patients, staff and guardians with a bad format or checksum.
WITH ids AS (
  SELECT 'patient' AS source, id AS row_id, pesel FROM patient
  UNION ALL SELECT 'person', id, pesel FROM person
  UNION ALL SELECT 'custodian', id, pesel FROM custodian
), c AS (
  SELECT *, regexp_matches(pesel, '^[0-9]{11}$') AS fmt FROM ids WHERE NOT (pesel IS NULL OR regexp_matches(pesel, '^\s*$'))
)
SELECT source, row_id, pesel, CASE WHEN NOT fmt THEN 'format' ELSE 'checksum' END AS problem
FROM c WHERE NOT fmt OR (CASE WHEN fmt THEN (CAST(substr(pesel,1,1) AS INT)*1 + CAST(substr(pesel,2,1) AS INT)*3 + CAST(substr(pesel,3,1) AS INT)*7 + CAST(substr(pesel,4,1) AS INT)*9 + CAST(substr(pesel,5,1) AS INT)*1 + CAST(substr(pesel,6,1) AS INT)*3 + CAST(substr(pesel,7,1) AS INT)*7 + CAST(substr(pesel,8,1) AS INT)*9 + CAST(substr(pesel,9,1) AS INT)*1 + CAST(substr(pesel,10,1) AS INT)*3 + CAST(substr(pesel,11,1) AS INT)*1) % 10 <> 0 ELSE false END)
