-- The guardian of each patient with a supervisor; the second guardian columns are NULL.
SELECT p.id, p.supervisor, c.id IS NOT NULL AS found, c.name, c.surname, c.sex, c.birthdate, c.pesel, c.phone, c.relation,
       CAST(NULL AS VARCHAR) AS second_name, CAST(NULL AS VARCHAR) AS second_surname, CAST(NULL AS VARCHAR) AS second_pesel
FROM patient p LEFT JOIN custodian c ON c.id = p.supervisor
WHERE p.supervisor IS NOT NULL
