WITH g AS (
  SELECT rnc_id, wbts_id,
         sum(rrc_ok) / NULLIF(sum(rrc_att), 0)
         * ((sum(ps_rab_ok) + sum(cs_rab_ok)) / NULLIF(sum(ps_rab_att) + sum(cs_rab_att), 0)) AS r
  FROM wcdma_counters GROUP BY rnc_id, wbts_id
)
SELECT rnc_id, wbts_id,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS voice_setup_pct
FROM g
