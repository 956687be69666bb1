-- Main diagnosis (first code by link id) and the remaining codes of each visit.
WITH links AS (SELECT DISTINCT id, visit, icd10 FROM recognition WHERE visit IS NOT NULL),
codes AS (SELECT id, regexp_replace(code, '^\s+|\s+$', '', 'g') AS code FROM icd10),
j AS (SELECT l.id, l.visit, c.code FROM links l JOIN codes c ON c.id = l.icd10 WHERE c.code <> ''),
lists AS (SELECT visit, list(code ORDER BY id) AS l FROM j GROUP BY visit)
SELECT visit, l[1] AS primary_code,
       CASE WHEN len(l) > 1 THEN array_to_string(l[2:], ',') END AS other_codes
FROM lists
