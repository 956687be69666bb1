-- Accepted rows of the vaccinations target.
WITH j AS (
  SELECT v.*, coalesce(v.vaccinator, v.person) AS staff, p.pesel AS p_pesel, s.pwz AS s_pwz, s.pesel AS s_pesel
  FROM vaccination v LEFT JOIN patient p ON p.id = v.patient
  LEFT JOIN person s ON s.id = coalesce(v.vaccinator, v.person)
), r AS (
  SELECT *,
    CASE WHEN coalesce(regexp_matches(datetime, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$'), false)
              AND try_cast(substr(datetime, 1, 10) || ' ' || CASE WHEN length(datetime) > 10 THEN substr(datetime, 12, 8) ELSE '00:00:00' END AS TIMESTAMP) IS NOT NULL
         THEN substr(datetime, 1, 10) || ' ' || CASE WHEN length(datetime) > 10 THEN substr(datetime, 12, 8) ELSE '00:00:00' END END AS given,
    CASE WHEN coalesce(regexp_matches(expiration_date, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$'), false)
              AND try_cast(substr(expiration_date, 1, 10) || ' ' || CASE WHEN length(expiration_date) > 10 THEN substr(expiration_date, 12, 8) ELSE '00:00:00' END AS TIMESTAMP) IS NOT NULL
         THEN substr(expiration_date, 1, 10) || ' ' || CASE WHEN length(expiration_date) > 10 THEN substr(expiration_date, 12, 8) ELSE '00:00:00' END END AS expires,
    CASE WHEN coalesce(regexp_replace(vaccination_kind, '^\s+|\s+$', '', 'g') = 'Z kalendarza szczepień', false) THEN '1' ELSE '0' END AS calendar,
    coalesce(CASE WHEN NOT (dose IS NULL OR regexp_matches(dose, '^\s*$')) THEN dose END,
             CASE WHEN NOT (number_of_dose IS NULL OR regexp_matches(number_of_dose, '^\s*$')) THEN number_of_dose END) AS dawka
  FROM j
)
SELECT CAST(NULL AS VARCHAR) AS InstalacjaId, CAST(id AS VARCHAR) AS IdImport, CAST(patient AS VARCHAR) AS PacjentIdImport,
       p_pesel AS PacjentPesel, CAST(staff AS VARCHAR) AS PracownikIdImport, s_pwz AS PracownikNPWZ, s_pesel AS PracownikPesel,
       drug AS Nazwa, vaccination_site AS MiejscePodania, vaccine_series AS NrSerii, given AS DataPodania, expires AS DataWaznosci,
       CAST(NULL AS VARCHAR) AS DrogaPodaniaId, calendar AS CzyZKalendarza, CAST(NULL AS VARCHAR) AS SzczepienieId, dawka AS Dawka
FROM r
WHERE given IS NOT NULL
  AND NOT (patient IS NULL AND (p_pesel IS NULL OR regexp_matches(p_pesel, '^\s*$')))
  AND NOT (staff IS NULL AND (s_pwz IS NULL OR regexp_matches(s_pwz, '^\s*$')) AND (s_pesel IS NULL OR regexp_matches(s_pesel, '^\s*$')))
  AND NOT (calendar = '1' AND dawka IS NULL)
