WITH p AS (
  SELECT 'gsm' AS "table", lac || '/' || ci AS cell, period_start, 'sd_ok' AS pair, sd_ok AS ok, sd_att AS att FROM gsm_counters
  UNION ALL SELECT 'gsm', lac || '/' || ci, period_start, 'tch_ok', tch_ok, tch_att FROM gsm_counters
  UNION ALL SELECT 'wcdma', rnc_id || '/' || wbts_id, period_start, 'rrc_ok', rrc_ok, rrc_att FROM wcdma_counters
  UNION ALL SELECT 'wcdma', rnc_id || '/' || wbts_id, period_start, 'ps_rab_ok', ps_rab_ok, ps_rab_att FROM wcdma_counters
  UNION ALL SELECT 'wcdma', rnc_id || '/' || wbts_id, period_start, 'cs_rab_ok', cs_rab_ok, cs_rab_att FROM wcdma_counters
  UNION ALL SELECT 'lte', enb_id || '/' || cell_id, period_start, 'rrc_ok', rrc_ok, rrc_att FROM lte_counters
  UNION ALL SELECT 'lte', enb_id || '/' || cell_id, period_start, 'erab_ok', erab_ok, erab_att FROM lte_counters
  UNION ALL SELECT 'lte', enb_id || '/' || cell_id, period_start, 'ul_lost', ul_lost, ul_total FROM lte_counters
  UNION ALL SELECT 'lte', enb_id || '/' || cell_id, period_start, 'dl_lost', dl_lost, dl_total FROM lte_counters
)
SELECT * FROM p
WHERE (ok IS NOT NULL AND att IS NOT NULL AND ok > att) OR ok < 0 OR att < 0
