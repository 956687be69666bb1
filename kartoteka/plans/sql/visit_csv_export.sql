-- One ';'-separated CSV record per visit row; values with separators, quotes or line breaks are quoted.
SELECT id, concat_ws(';',
  coalesce(CAST(id AS VARCHAR), ''), coalesce(CAST(patient AS VARCHAR), ''), coalesce(CAST(doctor AS VARCHAR), ''),
  coalesce(CAST(office AS VARCHAR), ''),
  CASE WHEN regexp_matches(created, '[;"\r\n]') THEN '"' || replace(created, '"', '""') || '"' ELSE coalesce(created, '') END,
  CASE WHEN regexp_matches(date, '[;"\r\n]') THEN '"' || replace(date, '"', '""') || '"' ELSE coalesce(date, '') END,
  CASE WHEN regexp_matches(state, '[;"\r\n]') THEN '"' || replace(state, '"', '""') || '"' ELSE coalesce(state, '') END,
  CASE WHEN regexp_matches(interview, '[;"\r\n]') THEN '"' || replace(interview, '"', '""') || '"' ELSE coalesce(interview, '') END,
  CASE WHEN regexp_matches(note, '[;"\r\n]') THEN '"' || replace(note, '"', '""') || '"' ELSE coalesce(note, '') END
) AS line
FROM visit
