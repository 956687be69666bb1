-- Public-payer flag per visit version: '1' when visit_kind contains 'NFZ' (case matters).
SELECT DISTINCT id, last_revision,
       CASE WHEN coalesce(contains(visit_kind, 'NFZ'), false) THEN '1' ELSE '0' END AS nfz
FROM visit
