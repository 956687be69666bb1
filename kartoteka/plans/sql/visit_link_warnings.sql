-- Department of each visit version's office, and which of its links to a patient, staff member or named unit are broken.
WITH v AS (SELECT DISTINCT id, last_revision, patient, doctor, office FROM visit),
u AS (SELECT department, arg_min(coalesce(name, ''), id) AS unit FROM office GROUP BY department),
o AS (SELECT office.id, department, NOT regexp_matches(unit, '^\s*$') AS named FROM office JOIN u USING (department))
SELECT v.id, v.last_revision, v.office, o.department,
  list_filter([CASE WHEN v.patient IS NOT NULL AND v.patient NOT IN (SELECT id FROM patient) THEN 'patient_unknown' END,
               CASE WHEN v.doctor IS NOT NULL AND v.doctor NOT IN (SELECT id FROM person) THEN 'staff_unknown' END,
               CASE WHEN v.office IS NOT NULL AND NOT coalesce(o.named, false) THEN 'unit_unknown' END],
              lambda w: w IS NOT NULL) AS warnings
FROM v LEFT JOIN o ON o.id = v.office
