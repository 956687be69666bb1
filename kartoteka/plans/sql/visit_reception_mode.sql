-- Admission mode of each visit version, blank read as 5, checked against the allowed codes.
WITH v AS (SELECT DISTINCT id, last_revision, reception_mode_choice AS m FROM visit),
r AS (SELECT id, last_revision,
             CASE WHEN m IS NULL OR regexp_matches(m, '^\s*$') THEN '5'
                  ELSE regexp_replace(m, '^\s+|\s+$', '', 'g') END AS reception_mode
      FROM v)
SELECT id, last_revision, reception_mode, reception_mode IN ('2', '4', '5', '7', '13', '14') AS valid FROM r
