SELECT 'gsm_counters' AS input, (SELECT count(*) FROM gsm_counters) AS row_count,
       (SELECT count(*) FROM gsm_counters) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gsm_counters)) AS repeated_rows,
       min(h) AS first_hour, max(h) AS last_hour, date_diff('hour', min(h), max(h)) + 1 - count(h) AS missing_hours
FROM (SELECT DISTINCT date_trunc('hour', period_start) AS h FROM gsm_counters)
UNION ALL
SELECT 'wcdma_counters' AS input, (SELECT count(*) FROM wcdma_counters) AS row_count,
       (SELECT count(*) FROM wcdma_counters) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wcdma_counters)) AS repeated_rows,
       min(h) AS first_hour, max(h) AS last_hour, date_diff('hour', min(h), max(h)) + 1 - count(h) AS missing_hours
FROM (SELECT DISTINCT date_trunc('hour', period_start) AS h FROM wcdma_counters)
UNION ALL
SELECT 'lte_counters' AS input, (SELECT count(*) FROM lte_counters) AS row_count,
       (SELECT count(*) FROM lte_counters) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lte_counters)) AS repeated_rows,
       min(h) AS first_hour, max(h) AS last_hour, date_diff('hour', min(h), max(h)) + 1 - count(h) AS missing_hours
FROM (SELECT DISTINCT date_trunc('hour', period_start) AS h FROM lte_counters)
UNION ALL
SELECT 'contracts' AS input, (SELECT count(*) FROM contracts) AS row_count,
       (SELECT count(*) FROM contracts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contracts)) AS repeated_rows,
       min(h) AS first_hour, max(h) AS last_hour, date_diff('hour', min(h), max(h)) + 1 - count(h) AS missing_hours
FROM (SELECT CAST(NULL AS TIMESTAMP) AS h)
UNION ALL
SELECT 'billing' AS input, (SELECT count(*) FROM billing) AS row_count,
       (SELECT count(*) FROM billing) - (SELECT count(*) FROM (SELECT DISTINCT * FROM billing)) AS repeated_rows,
       min(h) AS first_hour, max(h) AS last_hour, date_diff('hour', min(h), max(h)) + 1 - count(h) AS missing_hours
FROM (SELECT CAST(NULL AS TIMESTAMP) AS h)
UNION ALL
SELECT 'sites' AS input, (SELECT count(*) FROM sites) AS row_count,
       (SELECT count(*) FROM sites) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sites)) AS repeated_rows,
       min(h) AS first_hour, max(h) AS last_hour, date_diff('hour', min(h), max(h)) + 1 - count(h) AS missing_hours
FROM (SELECT CAST(NULL AS TIMESTAMP) AS h)
UNION ALL
SELECT 'measurements' AS input, (SELECT count(*) FROM measurements) AS row_count,
       (SELECT count(*) FROM measurements) - (SELECT count(*) FROM (SELECT DISTINCT * FROM measurements)) AS repeated_rows,
       min(h) AS first_hour, max(h) AS last_hour, date_diff('hour', min(h), max(h)) + 1 - count(h) AS missing_hours
FROM (SELECT DISTINCT try_strptime(ds || hs, '%Y%m%d%H') AS h FROM measurements)
UNION ALL
SELECT 'signalling' AS input, (SELECT count(*) FROM signalling) AS row_count,
       (SELECT count(*) FROM signalling) - (SELECT count(*) FROM (SELECT DISTINCT * FROM signalling)) AS repeated_rows,
       min(h) AS first_hour, max(h) AS last_hour, date_diff('hour', min(h), max(h)) + 1 - count(h) AS missing_hours
FROM (SELECT DISTINCT try_strptime(ds || hs, '%Y%m%d%H') AS h FROM signalling)
UNION ALL
SELECT 'http_records' AS input, (SELECT count(*) FROM http_records) AS row_count,
       (SELECT count(*) FROM http_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM http_records)) AS repeated_rows,
       min(h) AS first_hour, max(h) AS last_hour, date_diff('hour', min(h), max(h)) + 1 - count(h) AS missing_hours
FROM (SELECT DISTINCT try_strptime(ds || hs, '%Y%m%d%H') AS h FROM http_records)
