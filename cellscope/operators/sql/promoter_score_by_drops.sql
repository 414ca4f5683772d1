WITH r AS (
  SELECT msisdn, score FROM (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY survey_time DESC, response_id DESC) AS rn
    FROM survey_responses WHERE score IS NOT NULL
  ) WHERE rn = 1
),
d AS (SELECT msisdn, sum(drop_count) AS drops FROM (WITH h AS (SELECT eci, scenario FROM sites WHERE scenario LIKE '%医院%'),
j AS (SELECT s.* FROM signalling s LEFT JOIN h ON s.eci = h.eci)
SELECT imsi, msisdn,
       count(*) FILTER (WHERE (CASE WHEN regexp_matches(procedure_type, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(procedure_type, '\s', '', 'g') AS INTEGER) END) = 21 AND (CASE WHEN regexp_matches(release_cause, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(release_cause, '\s', '', 'g') AS INTEGER) END) IN (20, 23, 24, 28) AND release_time IS NOT NULL AND trim(release_time) <> '') AS drop_count
FROM j GROUP BY imsi, msisdn) GROUP BY msisdn),
b AS (
  SELECT r.score, coalesce(d.drops, 0) AS drops FROM r LEFT JOIN d ON r.msisdn = d.msisdn
)
SELECT CASE WHEN drops = 0 THEN '0' WHEN drops <= 2 THEN '1-2' ELSE '3+' END AS band, count(*) AS respondents, count(*) FILTER (WHERE score >= 9) AS promoters,
       count(*) FILTER (WHERE score <= 6) AS detractors,
       CAST(round(CAST(CAST(((count(*) FILTER (WHERE score >= 9)) - (count(*) FILTER (WHERE score <= 6))) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS promoter_score
FROM b GROUP BY 1
