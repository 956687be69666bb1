-- Doctor licence and national ID per visit version; visits without a known doctor are kept.
WITH v AS (SELECT DISTINCT id, last_revision, doctor FROM visit)
SELECT v.id, v.last_revision, v.doctor, p.id IS NOT NULL AS doctor_found, p.pwz, p.pesel,
       coalesce(regexp_matches(p.pwz, '^[0-9]{7}[A-Za-z]?$'), false) AS pwz_valid
FROM v LEFT JOIN person p ON p.id = v.doctor
