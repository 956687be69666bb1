-- Non-NULL foreign keys of the staged tables that match no row of their target table.
WITH links AS (
  SELECT 'visit' AS source, 'patient' AS "column", v.id AS row_id, v.patient AS key FROM visit v
  WHERE v.patient IS NOT NULL AND v.patient NOT IN (SELECT id FROM patient WHERE id IS NOT NULL)
  UNION SELECT 'vaccination', 'patient', id, patient FROM vaccination WHERE patient IS NOT NULL AND patient NOT IN (SELECT id FROM patient WHERE id IS NOT NULL)
  UNION SELECT 'patientpermanentdrug', 'patient', id, patient FROM patientpermanentdrug WHERE patient IS NOT NULL AND patient NOT IN (SELECT id FROM patient WHERE id IS NOT NULL)
  UNION SELECT 'visit', 'doctor', id, doctor FROM visit WHERE doctor IS NOT NULL AND doctor NOT IN (SELECT id FROM person WHERE id IS NOT NULL)
  UNION SELECT 'vaccination', 'vaccinator', id, vaccinator FROM vaccination WHERE vaccinator IS NOT NULL AND vaccinator NOT IN (SELECT id FROM person WHERE id IS NOT NULL)
  UNION SELECT 'vaccination', 'person', id, person FROM vaccination WHERE person IS NOT NULL AND person NOT IN (SELECT id FROM person WHERE id IS NOT NULL)
  UNION SELECT 'visit', 'office', id, office FROM visit WHERE office IS NOT NULL AND office NOT IN (SELECT id FROM office WHERE id IS NOT NULL)
  UNION SELECT 'recognition', 'visit', id, visit FROM recognition WHERE visit IS NOT NULL AND visit NOT IN (SELECT id FROM visit WHERE id IS NOT NULL)
  UNION SELECT 'visitnotes', 'visit', id, visit FROM visitnotes WHERE visit IS NOT NULL AND visit NOT IN (SELECT id FROM visit WHERE id IS NOT NULL)
  UNION SELECT 'recognition', 'icd10', id, icd10 FROM recognition WHERE icd10 IS NOT NULL AND icd10 NOT IN (SELECT id FROM icd10 WHERE id IS NOT NULL)
  UNION SELECT 'patient', 'registration_address', id, registration_address FROM patient WHERE registration_address IS NOT NULL AND registration_address NOT IN (SELECT id FROM address WHERE id IS NOT NULL)
  UNION SELECT 'patient', 'residence_address', id, residence_address FROM patient WHERE residence_address IS NOT NULL AND residence_address NOT IN (SELECT id FROM address WHERE id IS NOT NULL)
  UNION SELECT 'patient', 'supervisor', id, supervisor FROM patient WHERE supervisor IS NOT NULL AND supervisor NOT IN (SELECT id FROM custodian WHERE id IS NOT NULL)
  UNION SELECT 'patientpermanentdrug', 'drug', id, drug FROM patientpermanentdrug WHERE drug IS NOT NULL AND drug NOT IN (SELECT id FROM ver WHERE id IS NOT NULL)
)
SELECT DISTINCT source, "column", row_id, key FROM links
