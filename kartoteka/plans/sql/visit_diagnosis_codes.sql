-- Comma-joined diagnosis codes per visit in link-id order, with the number of unresolved links.
WITH links AS (SELECT DISTINCT id, visit, icd10 FROM recognition WHERE visit IS NOT NULL),
codes AS (SELECT id, regexp_replace(code, '^\s+|\s+$', '', 'g') AS code FROM icd10),
j AS (SELECT l.id, l.visit, CASE WHEN c.code <> '' THEN c.code END AS code
      FROM links l LEFT JOIN codes c ON c.id = l.icd10)
SELECT visit, string_agg(code, ',' ORDER BY id) FILTER (WHERE code IS NOT NULL) AS codes,
       CAST(count(code) AS INT) AS n_codes, CAST(count(*) - count(code) AS INT) AS unresolved
FROM j GROUP BY visit HAVING count(code) > 0
