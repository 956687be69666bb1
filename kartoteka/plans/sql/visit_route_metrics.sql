-- Versions read, accepted and rejected, and how many versions break each rule.
WITH v AS (SELECT DISTINCT id, last_revision, date, state, reception_mode_choice, patient, doctor, office, timeTo FROM visit),
f AS (
  SELECT
    NOT (coalesce(regexp_matches(date, '^\d{4}-\d{2}-\d{2}$'), false) AND try_cast(date AS DATE) IS NOT NULL) AS date_invalid,
    coalesce(regexp_replace(state, '^\s+|\s+$', '', 'g') NOT IN ('Zaplanowana', 'W trakcie', 'Zakończona', 'Rozliczana', 'Anulowana', 'Archiwalna'), true) AS status_unmapped,
    (CASE WHEN reception_mode_choice IS NULL OR regexp_matches(reception_mode_choice, '^\s*$') THEN '5'
          ELSE regexp_replace(reception_mode_choice, '^\s+|\s+$', '', 'g') END) NOT IN ('2', '4', '5', '7', '13', '14') AS reception_mode_invalid,
    patient IS NULL AS patient_missing, doctor IS NULL AS staff_missing, office IS NULL AS unit_missing,
    (timeTo IS NULL OR regexp_matches(timeTo, '^\s*$')) AS end_time_missing
  FROM v
), g AS (
  SELECT *, date_invalid OR status_unmapped OR reception_mode_invalid OR patient_missing OR staff_missing OR unit_missing AS rejected FROM f
)
SELECT 'read' AS metric, count(*) AS value FROM g
UNION ALL SELECT 'accepted', count(*) FILTER (WHERE NOT rejected) FROM g
UNION ALL SELECT 'rejected', count(*) FILTER (WHERE rejected) FROM g
UNION ALL SELECT 'date_invalid', count(*) FILTER (WHERE date_invalid) FROM g
UNION ALL SELECT 'status_unmapped', count(*) FILTER (WHERE status_unmapped) FROM g
UNION ALL SELECT 'reception_mode_invalid', count(*) FILTER (WHERE reception_mode_invalid) FROM g
UNION ALL SELECT 'patient_missing', count(*) FILTER (WHERE patient_missing) FROM g
UNION ALL SELECT 'staff_missing', count(*) FILTER (WHERE staff_missing) FROM g
UNION ALL SELECT 'unit_missing', count(*) FILTER (WHERE unit_missing) FROM g
UNION ALL SELECT 'end_time_missing', count(*) FILTER (WHERE end_time_missing) FROM g
