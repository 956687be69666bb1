-- Phones, postcodes and licence numbers that fail their format.
WITH v AS (
  SELECT 'patient' AS source, 'telephone' AS "column", id AS row_id, telephone AS value, 'phone' AS kind FROM patient
  UNION ALL SELECT 'patient', 'second_telephone', id, second_telephone, 'phone' FROM patient
  UNION ALL SELECT 'custodian', 'phone', id, phone, 'phone' FROM custodian
  UNION ALL SELECT 'person', 'telephone', id, telephone, 'phone' FROM person
  UNION ALL SELECT 'address', 'postal_code', id, postal_code, 'postcode' FROM address
  UNION ALL SELECT 'person', 'pwz', id, pwz, 'licence' FROM person
)
SELECT DISTINCT source, "column", row_id, value FROM v
WHERE NOT (value IS NULL OR regexp_matches(value, '^\s*$'))
  AND NOT CASE kind
        WHEN 'phone' THEN regexp_matches(regexp_replace(regexp_replace(value, '[ \-]', '', 'g'), '^\+', ''), '^[0-9]{9,15}$')
        WHEN 'postcode' THEN regexp_matches(value, '^[0-9]{2}-[0-9]{3}$')
        ELSE regexp_matches(value, '^[0-9]{7}[A-Za-z]?$') END
