-- Patients with a valid PESEL whose recorded birth date or sex disagrees with it.
WITH p AS (
  SELECT id, pesel, birthdate, date_of_birth, sex,
         coalesce(regexp_matches(pesel, '^[0-9]{11}$'), false) AS fmt FROM patient
), v AS (
  SELECT *, CASE WHEN fmt THEN (CAST(substr(pesel,1,1) AS INT)*1 + CAST(substr(pesel,2,1) AS INT)*3 + CAST(substr(pesel,3,1) AS INT)*7 + CAST(substr(pesel,4,1) AS INT)*9 + CAST(substr(pesel,5,1) AS INT)*1 + CAST(substr(pesel,6,1) AS INT)*3 + CAST(substr(pesel,7,1) AS INT)*7 + CAST(substr(pesel,8,1) AS INT)*9 + CAST(substr(pesel,9,1) AS INT)*1 + CAST(substr(pesel,10,1) AS INT)*3 + CAST(substr(pesel,11,1) AS INT)*1) % 10 = 0 ELSE false END AS valid FROM p
), d AS (
  SELECT *, CAST(substr(pesel, 1, 2) AS INT) AS yy, CAST(substr(pesel, 3, 2) AS INT) AS mm, CAST(substr(pesel, 5, 2) AS INT) AS dd
  FROM v WHERE valid
), e AS (
  SELECT *,
    CASE WHEN mm BETWEEN 81 AND 92 THEN 1800 WHEN mm BETWEEN 1 AND 12 THEN 1900 WHEN mm BETWEEN 21 AND 32 THEN 2000
         WHEN mm BETWEEN 41 AND 52 THEN 2100 WHEN mm BETWEEN 61 AND 72 THEN 2200 END AS century,
    mm - CASE WHEN mm > 80 THEN 80 WHEN mm > 60 THEN 60 WHEN mm > 40 THEN 40 WHEN mm > 20 THEN 20 ELSE 0 END AS month
  FROM d
), f AS (
  SELECT id, pesel,
    try_cast(lpad(CAST(century + yy AS VARCHAR), 4, '0') || '-' || lpad(CAST(month AS VARCHAR), 2, '0') || '-' || lpad(CAST(dd AS VARCHAR), 2, '0') AS DATE) AS pesel_birth_date,
    CASE WHEN CAST(substr(pesel, 10, 1) AS INT) % 2 = 0 THEN 'k' ELSE 'm' END AS pesel_sex,
    coalesce(
      CASE WHEN regexp_matches(birthdate, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(birthdate AS DATE) END,
      CASE WHEN regexp_matches(date_of_birth, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(date_of_birth AS DATE) END,
      CASE WHEN regexp_matches(date_of_birth, '^\d{2}\.\d{2}\.\d{4}$') THEN try_strptime(date_of_birth, '%d.%m.%Y')::DATE END) AS birth_date,
    CASE sex WHEN 'Kobieta' THEN 'k' WHEN 'Mężczyzna' THEN 'm' END AS sex
  FROM e WHERE century IS NOT NULL
), g AS (
  SELECT *, coalesce(birth_date <> pesel_birth_date, false) AS birth_mismatch, coalesce(sex <> pesel_sex, false) AS sex_mismatch
  FROM f WHERE pesel_birth_date IS NOT NULL
)
SELECT * FROM g WHERE birth_mismatch OR sex_mismatch
