-- Non-blank notes of each visit in note-id order, joined by line feeds.
WITH n AS (SELECT DISTINCT id, visit, note FROM visitnotes
           WHERE visit IS NOT NULL AND NOT (note IS NULL OR regexp_matches(note, '^\s*$')))
SELECT visit, string_agg(note, chr(10) ORDER BY id) AS text, CAST(count(*) AS INT) AS n_notes
FROM n GROUP BY visit
