WITH g AS (
  SELECT enb_id, cell_id, CAST(period_start AS DATE) AS day,
         sum(rrc_ok) / NULLIF(sum(rrc_att), 0) * (sum(erab_ok) / NULLIF(sum(erab_att), 0)) AS r1
  FROM lte_counters GROUP BY enb_id, cell_id, CAST(period_start AS DATE)
), m AS (
  SELECT enb_id, cell_id, day,
         CAST(round(CAST(CAST(CAST(round(CAST(CAST(r1 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS radio_setup_pct
  FROM g
)
SELECT a.enb_id, a.cell_id, a.day, a.radio_setup_pct, b.radio_setup_pct AS prev_pct,
       CAST(round(CAST(CAST(a.radio_setup_pct - b.radio_setup_pct AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS change_pct
FROM m a LEFT JOIN m b
  ON a.enb_id = b.enb_id AND a.cell_id = b.cell_id AND b.day = a.day - INTERVAL 1 DAY
