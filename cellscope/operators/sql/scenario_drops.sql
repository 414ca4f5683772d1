SELECT imsi, msisdn,
       count(*) FILTER (WHERE (CASE WHEN regexp_matches(procedure_type, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(procedure_type, '\s', '', 'g') AS INTEGER) END) = 21 AND (CASE WHEN regexp_matches(release_cause, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(release_cause, '\s', '', 'g') AS INTEGER) END) IN (20, 23, 24, 28) AND release_time IS NOT NULL AND trim(release_time) <> ''
                        AND eci IN (SELECT eci FROM sites WHERE scenario LIKE '%医院%')) AS drop_count
FROM signalling GROUP BY imsi, msisdn
