-- Accepted rows of the permanent-drugs target at the default run time.
WITH d AS (
  SELECT m.*, p.pesel AS p_pesel, v.ean13,
         regexp_replace(m.dosation, '^\s+|\s+$', '', 'g') AS dt
  FROM patientpermanentdrug m LEFT JOIN patient p ON p.id = m.patient LEFT JOIN ver v ON v.id = m.drug
), n AS (
  SELECT *, regexp_extract(dt, '^[0-9]+([.,][0-9]+)?', 0) AS num,
         CASE WHEN drug IS NULL THEN composition ELSE ean13 END AS barcode FROM d
), w AS (
  SELECT *, CASE WHEN num <> '' THEN regexp_extract(regexp_replace(substr(dt, length(num) + 1), '^\s+|\s+$', '', 'g'), '^\S*', 0)
                 ELSE dt END AS word,
         CAST(CASE WHEN num <> '' THEN try_cast(replace(num, ',', '.') AS DECIMAL(12,3)) END AS VARCHAR) AS qty
  FROM n
)
SELECT CAST(NULL AS VARCHAR) AS InstalacjaId, CAST(NULL AS VARCHAR) AS PacjentId, CAST(patient AS VARCHAR) AS PacjentIdImport,
       p_pesel AS PacjentPesel, CAST(NULL AS VARCHAR) AS PracownikId, CAST(NULL AS VARCHAR) AS PracownikIdImport,
       barcode AS KodKreskowy, '2025-01-01 00:00:00' AS DataZalecenia, CAST(NULL AS VARCHAR) AS DataZakonczenia,
       recommendation AS Dawkowanie,
       CASE WHEN contains(qty, '.') THEN regexp_replace(regexp_replace(qty, '0+$', ''), '\.$', '') ELSE qty END AS Ilosc,
       CASE WHEN dosation IS NULL OR regexp_matches(dosation, '^\s*$') THEN NULL
            WHEN lower(word) IN ('op', 'op.') THEN '1' ELSE '2' END AS RodzajIlosci,
       payment AS KodOdplatnosci
FROM w
WHERE NOT (barcode IS NULL OR regexp_matches(barcode, '^\s*$'))
  AND NOT (patient IS NULL AND (p_pesel IS NULL OR regexp_matches(p_pesel, '^\s*$')))
