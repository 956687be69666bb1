-- Target status codes of visit states; values no code covers give NULL.
WITH v AS (SELECT DISTINCT id, last_revision, state FROM visit),
s AS (SELECT *, CASE regexp_replace(state, '^\s+|\s+$', '', 'g')
                  WHEN 'Zaplanowana' THEN '1' WHEN 'W trakcie' THEN '2' WHEN 'Zakończona' THEN '3'
                  WHEN 'Rozliczana' THEN '4' WHEN 'Anulowana' THEN '9' WHEN 'Archiwalna' THEN '3' END AS status
      FROM v)
SELECT id, last_revision, state, status, status IS NOT NULL AS mapped FROM s
