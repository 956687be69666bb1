-- Visits in their latest version, their diagnoses and notes, and vaccinations, numbered by day within each patient.
WITH s AS (
  SELECT *, CASE WHEN regexp_matches(last_revision, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN try_cast(last_revision AS TIMESTAMP) END AS ts FROM visit
), v AS (
  SELECT id, patient, date, interview FROM s
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, last_revision DESC NULLS LAST) = 1
), e AS (
  SELECT patient, date AS stamp, 'visit' AS kind, id AS row_id, interview AS text FROM v
  UNION ALL
  SELECT v.patient, v.date, 'diagnosis', r.id, regexp_replace(i.code, '^\s+|\s+$', '', 'g')
  FROM (SELECT DISTINCT * FROM recognition) r JOIN v ON v.id = r.visit LEFT JOIN icd10 i ON i.id = r.icd10
  UNION ALL
  SELECT v.patient, v.date, 'note', n.id, n.note FROM (SELECT DISTINCT * FROM visitnotes) n JOIN v ON v.id = n.visit
  UNION ALL
  SELECT patient, datetime, 'vaccination', id, drug FROM vaccination
), d AS (
  SELECT patient, kind, row_id, text, CASE WHEN regexp_matches(stamp, '^\d{4}-\d{2}-\d{2}') THEN try_cast(stamp[:10] AS DATE) END AS day
  FROM e WHERE patient IS NOT NULL
)
SELECT patient, row_number() OVER (PARTITION BY patient ORDER BY day NULLS LAST, kind, row_id) AS position, kind, row_id, day, text FROM d
