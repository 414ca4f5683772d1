WITH g AS (
  SELECT enb_id, cell_id,
         sum(rrc_ok) / NULLIF(sum(rrc_att), 0) * (sum(erab_ok) / NULLIF(sum(erab_att), 0)) AS r1,
         sum(rrc_att) AS rrc_att
  FROM lte_counters GROUP BY enb_id, cell_id
), m AS (
  SELECT enb_id, cell_id, rrc_att,
         CAST(round(CAST(CAST(CAST(round(CAST(CAST(r1 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS radio_setup_pct
  FROM g
)
SELECT CAST(row_number() OVER (ORDER BY radio_setup_pct, enb_id, cell_id) AS INTEGER) AS rank,
       enb_id, cell_id, radio_setup_pct, rrc_att
FROM m WHERE radio_setup_pct IS NOT NULL
ORDER BY radio_setup_pct, enb_id, cell_id
LIMIT 20
