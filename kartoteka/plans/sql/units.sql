-- One unit per department, represented by its office with the smallest id; blank names are rejected.
WITH o AS (SELECT department, id, name, active,
                  row_number() OVER (PARTITION BY department ORDER BY id) AS rn FROM office)
SELECT CAST(department AS VARCHAR) AS IdImport, name AS Nazwa,
       CASE WHEN active = 'True' THEN '1' WHEN active = 'False' THEN '0' END AS Aktywna, CAST(id AS VARCHAR) AS IdWewnetrzny
FROM o WHERE rn = 1 AND NOT (name IS NULL OR regexp_matches(name, '^\s*$'))
