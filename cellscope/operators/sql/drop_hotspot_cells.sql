WITH d AS (
  SELECT * FROM signalling
  WHERE (CASE WHEN regexp_matches(procedure_type, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(procedure_type, '\s', '', 'g') AS INTEGER) END) = 21 AND (CASE WHEN regexp_matches(release_cause, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(release_cause, '\s', '', 'g') AS INTEGER) END) IN (20, 23, 24, 28) AND release_time IS NOT NULL AND trim(release_time) <> ''
)
SELECT eci, count(*) AS drops,
       count(DISTINCT CASE WHEN imsi IS NOT NULL AND trim(imsi) <> '' THEN imsi END) AS sims,
       eci IN (SELECT eci FROM sites WHERE scenario LIKE '%医院%') AS hospital,
       eci IN (SELECT eci FROM sites) AS known_cell
FROM d GROUP BY eci
