-- Patients mapped to six target columns by the default mapping rows, with the columns whose value can't be converted.
WITH codes AS (
  SELECT regexp_replace(source_value, '^\s+|\s+$', '', 'g') AS value, arg_min(struct_pack(code := target_code), id) AS hit
  FROM code_table WHERE model = 'gabinet.patient' AND field = 'sex' AND source_value IS NOT NULL GROUP BY 1
), p AS (
  SELECT p.*, c.pesel AS guardian,
         CASE WHEN regexp_matches(coalesce(p.birthdate, ''), '^\s*$') THEN p.date_of_birth ELSE p.birthdate END AS born,
         regexp_replace(p.sex, '^\s+|\s+$', '', 'g') AS sex_value
  FROM patient p LEFT JOIN custodian c ON c.id = p.supervisor
), v AS (
  SELECT p.*, codes.hit,
         CASE WHEN regexp_matches(born, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?$')
              THEN try_strptime(CASE WHEN length(born) = 10 THEN born || ' 00:00:00' ELSE replace(substr(born, 1, 19), 'T', ' ') END, '%Y-%m-%d %H:%M:%S') END AS stamp
  FROM p LEFT JOIN codes ON codes.value = p.sex_value
)
SELECT id AS "IdImport",
       CASE WHEN NOT regexp_matches(surname, '^\s*$') AND length(surname) <= 50 THEN surname END AS "Nazwisko",
       strftime(stamp, '%Y-%m-%d %H:%M:%S') AS "DataUrodzenia",
       hit.code AS "Plec",
       CASE is_refugee WHEN 'True' THEN '1' WHEN 'False' THEN '0' END AS "Uchodzca",
       CASE WHEN NOT regexp_matches(guardian, '^\s*$') AND length(guardian) <= 11 THEN guardian END AS "PeselOpiekuna",
       list_sort(list_filter([
         CASE WHEN NOT regexp_matches(surname, '^\s*$') AND length(surname) > 50 THEN 'Nazwisko' END,
         CASE WHEN NOT regexp_matches(born, '^\s*$') AND stamp IS NULL THEN 'DataUrodzenia' END,
         CASE WHEN sex_value <> '' AND hit IS NULL THEN 'Plec' END,
         CASE WHEN NOT regexp_matches(is_refugee, '^\s*$') AND is_refugee NOT IN ('True', 'False') THEN 'Uchodzca' END,
         CASE WHEN NOT regexp_matches(guardian, '^\s*$') AND length(guardian) > 11 THEN 'PeselOpiekuna' END
       ], lambda x: x IS NOT NULL)) AS failed
FROM v
