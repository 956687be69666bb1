-- One current row per visit id: the greatest valid revision stamp wins, then the greatest text.
WITH r AS (
  SELECT *,
    CASE WHEN coalesce(regexp_matches(last_revision, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$'), false)
              AND try_cast(substr(last_revision, 1, 10) || ' ' || substr(last_revision, 12, 8) AS TIMESTAMP) IS NOT NULL
         THEN substr(last_revision, 1, 10) || ' ' || substr(last_revision, 12, 8) || '.'
              || rpad(coalesce(nullif(regexp_extract(last_revision, '\.(\d*)$', 1), ''), ''), 6, '0') END AS ts
  FROM visit
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts IS NOT NULL DESC, ts DESC NULLS LAST,
                                                      last_revision DESC NULLS LAST) AS rn
  FROM r
)
SELECT id, patient, doctor, office, created, date, timeFrom, timeTo, state, visit_kind, reception_mode_choice,
       interview, examination, recommendation, note, visittype, last_revision, recognition_description
FROM ranked WHERE rn = 1
