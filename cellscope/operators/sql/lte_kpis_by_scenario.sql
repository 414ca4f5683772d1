WITH c AS (
  SELECT *,
         CAST(CASE WHEN regexp_matches(enb_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(enb_id, '\s', '', 'g') AS INTEGER) END AS BIGINT) * 256
         + CASE WHEN regexp_matches(cell_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(cell_id, '\s', '', 'g') AS INTEGER) END AS eci_n
  FROM lte_counters
), s AS (
  SELECT CAST(CASE WHEN regexp_matches(eci, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(eci, '\s', '', 'g') AS INTEGER) END AS BIGINT) AS eci_n,
         scenario, site_type
  FROM sites
), j AS (
  SELECT c.*, s.scenario, s.site_type FROM c LEFT JOIN s ON c.eci_n = s.eci_n
), g AS (
  SELECT scenario, site_type, sum(rrc_ok) / NULLIF(sum(rrc_att), 0) * (sum(erab_ok) / NULLIF(sum(erab_att), 0)) AS r1,
         (sum(csfb_redirect) + sum(csfb_handover)) / NULLIF(sum(csfb_setup_att) + sum(csfb_modify_att), 0) AS r2,
         sum(ul_lost) / NULLIF(sum(ul_total), 0) AS r3,
         sum(dl_lost) / NULLIF(sum(dl_total), 0) AS r4
  FROM j GROUP BY scenario, site_type
)
SELECT scenario, site_type,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r1 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS radio_setup_pct,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r2 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS csfb_success_pct,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r3 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS ul_loss_pct,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST(r4 AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS dl_loss_pct
FROM g
