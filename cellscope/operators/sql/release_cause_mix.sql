SELECT CASE WHEN regexp_matches(procedure_type, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(procedure_type, '\s', '', 'g') AS INTEGER) END AS procedure_type, CASE WHEN regexp_matches(release_cause, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(release_cause, '\s', '', 'g') AS INTEGER) END AS release_cause,
       count(*) AS events,
       count(*) FILTER (WHERE release_time IS NOT NULL AND trim(release_time) <> '') AS with_release_time
FROM signalling GROUP BY 1, 2
