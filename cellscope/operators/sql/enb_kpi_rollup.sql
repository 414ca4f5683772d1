WITH g AS (
  SELECT 'cell' AS level, enb_id, cell_id, sum(rrc_ok) / NULLIF(sum(rrc_att), 0) * (sum(erab_ok) / NULLIF(sum(erab_att), 0)) AS r1,
         (sum(csfb_redirect) + sum(csfb_handover)) / NULLIF(sum(csfb_setup_att) + sum(csfb_modify_att), 0) AS r2,
         sum(ul_lost) / NULLIF(sum(ul_total), 0) AS r3,
         sum(dl_lost) / NULLIF(sum(dl_total), 0) AS r4
  FROM lte_counters GROUP BY enb_id, cell_id
  UNION ALL
  SELECT 'enb' AS level, enb_id, CAST(NULL AS VARCHAR) AS cell_id, sum(rrc_ok) / NULLIF(sum(rrc_att), 0) * (sum(erab_ok) / NULLIF(sum(erab_att), 0)) AS r1,
         (sum(csfb_redirect) + sum(csfb_handover)) / NULLIF(sum(csfb_setup_att) + sum(csfb_modify_att), 0) AS r2,
         sum(ul_lost) / NULLIF(sum(ul_total), 0) AS r3,
         sum(dl_lost) / NULLIF(sum(dl_total), 0) AS r4
  FROM lte_counters GROUP BY enb_id
  UNION ALL
  SELECT 'all' AS level, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), sum(rrc_ok) / NULLIF(sum(rrc_att), 0) * (sum(erab_ok) / NULLIF(sum(erab_att), 0)) AS r1,
         (sum(csfb_redirect) + sum(csfb_handover)) / NULLIF(sum(csfb_setup_att) + sum(csfb_modify_att), 0) AS r2,
         sum(ul_lost) / NULLIF(sum(ul_total), 0) AS r3,
         sum(dl_lost) / NULLIF(sum(dl_total), 0) AS r4
  FROM lte_counters
)
SELECT level, enb_id, cell_id,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r1 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS radio_setup_pct,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r2 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS csfb_success_pct,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r3 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS ul_loss_pct,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r4 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS dl_loss_pct
FROM g
