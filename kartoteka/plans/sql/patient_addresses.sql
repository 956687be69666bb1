-- Registration and residence address of each patient; a missing residence takes the registration address.
WITH j AS (
  SELECT p.id, r.id IS NOT NULL AS reg_found, s.id IS NOT NULL AS res_found,
         r.country AS rc, r.province AS rp, r.city AS rm, r.postal_code AS rk, r.street AS ru, r.street_number AS rd, r.flat_number AS rf,
         s.country AS sc, s.province AS sp, s.city AS sm, s.postal_code AS sk, s.street AS su, s.street_number AS sd, s.flat_number AS sf
  FROM patient p LEFT JOIN address r ON r.id = p.registration_address LEFT JOIN address s ON s.id = p.residence_address
), c AS (
  SELECT id, rc, rp, rm, rk, ru, rd, rf, NOT res_found AS fb,
         CASE WHEN res_found THEN sc ELSE rc END AS xc, CASE WHEN res_found THEN sp ELSE rp END AS xp,
         CASE WHEN res_found THEN sm ELSE rm END AS xm, CASE WHEN res_found THEN sk ELSE rk END AS xk,
         CASE WHEN res_found THEN su ELSE ru END AS xu, CASE WHEN res_found THEN sd ELSE rd END AS xd,
         CASE WHEN res_found THEN sf ELSE rf END AS xf
  FROM j
)
SELECT id,
  CASE WHEN rc IS NULL OR regexp_matches(rc, '^\s*$') THEN 'Polska' ELSE rc END AS KrajZameldowanie,
  rp AS WojewodztwoZameldowanie, rm AS MiejscowoscZameldowanie, rk AS KodPocztowyZameldowanie, ru AS UlicaZameldowanie,
  rd AS NrDomuZameldowanie, rf AS NrMieszkaniaZameldowanie,
  CASE WHEN xc IS NULL OR regexp_matches(xc, '^\s*$') THEN 'Polska' ELSE xc END AS KrajZamieszkanie,
  xp AS WojewodztwoZamieszkanie, xm AS MiejscowoscZamieszkanie, xk AS KodPocztowyZamieszkanie, xu AS UlicaZamieszkanie,
  xd AS NrDomuZamieszkanie, xf AS NrMieszkaniaZamieszkanie, fb AS residence_fallback
FROM c
