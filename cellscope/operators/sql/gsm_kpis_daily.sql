WITH g AS (
  SELECT lac, ci, CAST(period_start AS DATE) AS day,
         sum(sd_ok) / NULLIF(sum(sd_att), 0) * (sum(tch_ok) / NULLIF(sum(tch_att), 0)) AS r
  FROM gsm_counters GROUP BY lac, ci, CAST(period_start AS DATE)
)
SELECT lac, ci, day,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS voice_setup_pct
FROM g
