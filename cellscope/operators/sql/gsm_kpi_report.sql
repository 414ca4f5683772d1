WITH g AS (
  SELECT lac, ci,
         sum(sd_ok) / NULLIF(sum(sd_att), 0) * (sum(tch_ok) / NULLIF(sum(tch_att), 0)) AS r
  FROM gsm_counters GROUP BY lac, ci
)
SELECT lac,
       CASE WHEN regexp_matches(ci, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_replace(ci, '\s', '', 'g') AS INTEGER) END AS ci,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS voice_setup_pct
FROM g
