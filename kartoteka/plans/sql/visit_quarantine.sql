-- Errors and warnings of each visit version; versions without errors are accepted.
WITH v AS (SELECT DISTINCT id, last_revision, date, state, reception_mode_choice, patient, doctor, office, timeTo FROM visit),
f AS (
  SELECT id, last_revision,
    NOT (coalesce(regexp_matches(date, '^\d{4}-\d{2}-\d{2}$'), false) AND try_cast(date AS DATE) IS NOT NULL) AS date_invalid,
    coalesce(regexp_replace(state, '^\s+|\s+$', '', 'g') NOT IN ('Zaplanowana', 'W trakcie', 'Zakończona', 'Rozliczana', 'Anulowana', 'Archiwalna'), true) AS status_unmapped,
    (CASE WHEN reception_mode_choice IS NULL OR regexp_matches(reception_mode_choice, '^\s*$') THEN '5'
          ELSE regexp_replace(reception_mode_choice, '^\s+|\s+$', '', 'g') END) NOT IN ('2', '4', '5', '7', '13', '14') AS reception_mode_invalid,
    patient IS NULL AS patient_missing, doctor IS NULL AS staff_missing, office IS NULL AS unit_missing,
    (timeTo IS NULL OR regexp_matches(timeTo, '^\s*$')) AS end_time_missing
  FROM v
), e AS (
  SELECT id, last_revision,
    list_concat(CASE WHEN date_invalid THEN ['date_invalid'] ELSE CAST([] AS VARCHAR[]) END,
                CASE WHEN patient_missing THEN ['patient_missing'] ELSE CAST([] AS VARCHAR[]) END,
                CASE WHEN reception_mode_invalid THEN ['reception_mode_invalid'] ELSE CAST([] AS VARCHAR[]) END,
                CASE WHEN staff_missing THEN ['staff_missing'] ELSE CAST([] AS VARCHAR[]) END,
                CASE WHEN status_unmapped THEN ['status_unmapped'] ELSE CAST([] AS VARCHAR[]) END,
                CASE WHEN unit_missing THEN ['unit_missing'] ELSE CAST([] AS VARCHAR[]) END) AS errors,
    CASE WHEN end_time_missing THEN ['end_time_missing'] ELSE CAST([] AS VARCHAR[]) END AS warnings
  FROM f
)
SELECT id, last_revision, len(errors) = 0 AS accepted, errors, warnings FROM e
