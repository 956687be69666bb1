-- Every distinct value of the coded visit columns, NULL included, with rows and distinct visit ids.
WITH long AS (
  SELECT id, 'state' AS "column", state AS value FROM visit
  UNION ALL SELECT id, 'visit_kind', visit_kind FROM visit
  UNION ALL SELECT id, 'reception_mode_choice', reception_mode_choice FROM visit
  UNION ALL SELECT id, 'visittype', visittype FROM visit
)
SELECT "column", value, count(*) AS "rows", count(DISTINCT id) AS visits FROM long GROUP BY "column", value
