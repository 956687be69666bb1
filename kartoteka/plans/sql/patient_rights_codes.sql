-- Entitlement code per patient: the placeholder X gives '', blank gives NULL.
WITH t AS (SELECT id, rights, regexp_replace(rights, '^\s+|\s+$', '', 'g') AS r FROM patient)
SELECT id, rights, CASE WHEN r = 'X' THEN '' WHEN r = '' THEN NULL ELSE r END AS code, coalesce(r = 'X', false) AS "none"
FROM t
