-- Patients who share a valid national ID, or name, surname and birth date, directly or through other records.
WITH RECURSIVE p AS (
  SELECT id,
    CASE WHEN regexp_full_match(pesel, '[0-9]{11}')
          AND list_sum(list_transform(range(1, 12), lambda i: CAST(substr(pesel, i, 1) AS INT) * [1, 3, 7, 9, 1, 3, 7, 9, 1, 3, 1][i])) % 10 = 0
         THEN pesel END AS pesel,
    nullif(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '') AS name,
    nullif(lower(regexp_replace(surname, '^\s+|\s+$', '', 'g')), '') AS surname,
    coalesce(CASE WHEN regexp_full_match(birthdate, '\d{4}-\d{2}-\d{2}') THEN try_cast(birthdate AS DATE) END,
             CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}') THEN try_cast(date_of_birth AS DATE) END,
             CASE WHEN regexp_full_match(date_of_birth, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(date_of_birth, '%d.%m.%Y') AS DATE) END) AS born
  FROM patient
), m AS (
  SELECT a.id AS a, b.id AS b FROM p a JOIN p b ON a.pesel = b.pesel
  UNION
  SELECT a.id, b.id FROM p a JOIN p b ON a.name = b.name AND a.surname = b.surname AND a.born = b.born
), r AS (
  SELECT a, b FROM m
  UNION
  SELECT r.a, m.b FROM r JOIN m ON r.b = m.a
)
SELECT a AS id, min(b) AS group_id, count(*) AS size FROM r GROUP BY a HAVING count(*) > 1
