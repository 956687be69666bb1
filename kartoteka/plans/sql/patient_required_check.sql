-- Patients lacking identity data, or a document number for a given document type.
SELECT id, 'identity_missing' AS rule, 'error' AS severity FROM patient
WHERE (name IS NULL OR regexp_matches(name, '^\s*$')) AND (surname IS NULL OR regexp_matches(surname, '^\s*$'))
  AND (pesel IS NULL OR regexp_matches(pesel, '^\s*$'))
UNION ALL
SELECT id, 'document_number_missing', 'error' FROM patient
WHERE NOT (identity_type IS NULL OR regexp_matches(identity_type, '^\s*$'))
  AND (identity_num IS NULL OR regexp_matches(identity_num, '^\s*$'))
