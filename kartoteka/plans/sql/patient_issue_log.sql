-- Every error and warning of patient rows, with the offending value.
WITH p AS (
  SELECT *, coalesce(regexp_matches(pesel, '^[0-9]{11}$'), false) AS fmt,
         regexp_replace(regexp_replace(telephone, '[ \-]', '', 'g'), '^\+', '') AS digits
  FROM patient
), v AS (SELECT *, CASE WHEN fmt THEN (CAST(substr(pesel,1,1) AS INT)*1 + CAST(substr(pesel,2,1) AS INT)*3 + CAST(substr(pesel,3,1) AS INT)*7 + CAST(substr(pesel,4,1) AS INT)*9 + CAST(substr(pesel,5,1) AS INT)*1 + CAST(substr(pesel,6,1) AS INT)*3 + CAST(substr(pesel,7,1) AS INT)*7 + CAST(substr(pesel,8,1) AS INT)*9 + CAST(substr(pesel,9,1) AS INT)*1 + CAST(substr(pesel,10,1) AS INT)*3 + CAST(substr(pesel,11,1) AS INT)*1) % 10 = 0 ELSE false END AS valid FROM p)
SELECT id, 'identity_missing' AS rule, 'error' AS severity, CAST(NULL AS VARCHAR) AS value FROM v
WHERE (name IS NULL OR regexp_matches(name, '^\s*$')) AND (surname IS NULL OR regexp_matches(surname, '^\s*$'))
  AND (pesel IS NULL OR regexp_matches(pesel, '^\s*$'))
UNION ALL
SELECT id, 'document_number_missing', 'error', identity_type FROM v
WHERE NOT (identity_type IS NULL OR regexp_matches(identity_type, '^\s*$'))
  AND (identity_num IS NULL OR regexp_matches(identity_num, '^\s*$'))
UNION ALL
SELECT id, 'pesel_invalid', 'warning', pesel FROM v WHERE NOT (pesel IS NULL OR regexp_matches(pesel, '^\s*$')) AND NOT valid
UNION ALL
SELECT id, 'sex_unmapped', 'warning', sex FROM v
WHERE NOT (sex IS NULL OR regexp_matches(sex, '^\s*$'))
  AND regexp_replace(sex, '^\s+|\s+$', '', 'g') NOT IN ('Kobieta', 'Mężczyzna')
UNION ALL
SELECT id, 'phone_invalid', 'warning', telephone FROM v
WHERE NOT (telephone IS NULL OR regexp_matches(telephone, '^\s*$')) AND NOT regexp_matches(digits, '^[0-9]{9,15}$')
UNION ALL
SELECT id, 'email_invalid', 'warning', email FROM v
WHERE NOT (email IS NULL OR regexp_matches(email, '^\s*$')) AND NOT regexp_matches(email, '^[^@\s]+@[^@\s]+$')
