-- Trimmed, non-blank coded values outside their code tables, with rows and distinct ids holding each.
WITH long AS (
  SELECT 'visit' AS source, 'state' AS "column", id, regexp_replace(state, '^\s+|\s+$', '', 'g') AS value FROM visit
  WHERE NOT (state IS NULL OR regexp_matches(state, '^\s*$'))
  UNION ALL
  SELECT 'visit', 'reception_mode_choice', id, regexp_replace(reception_mode_choice, '^\s+|\s+$', '', 'g') FROM visit
  WHERE NOT (reception_mode_choice IS NULL OR regexp_matches(reception_mode_choice, '^\s*$'))
  UNION ALL
  SELECT 'patient', 'sex', id, regexp_replace(sex, '^\s+|\s+$', '', 'g') FROM patient
  WHERE NOT (sex IS NULL OR regexp_matches(sex, '^\s*$'))
)
SELECT source, "column", value, count(*) AS "rows", count(DISTINCT id) AS ids FROM long
WHERE NOT ((source = 'visit' AND "column" = 'state' AND value IN ('Zaplanowana', 'W trakcie', 'Zakończona', 'Rozliczana', 'Anulowana', 'Archiwalna'))
        OR (source = 'visit' AND "column" = 'reception_mode_choice' AND value IN ('2', '4', '5', '7', '13', '14'))
        OR (source = 'patient' AND "column" = 'sex' AND value IN ('Kobieta', 'Mężczyzna')))
GROUP BY source, "column", value
