-- Every day and number over the raw records of that day and the two before.
WITH p AS (
  SELECT *, CAST(try_strptime(ds, '%Y%m%d') AS DATE) AS d,
         CASE WHEN regexp_full_match(app_type, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(app_type) AS INTEGER) END AS t,
         CASE WHEN regexp_full_match(http_status, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(http_status) AS INTEGER) END AS status
  FROM http_records WHERE regexp_full_match(ds, '\d{8}')
), f AS (
  SELECT *, coalesce(data_dl >= 200000 AND last_content_latency > 0, false) AS large,
         coalesce(status < 400 AND first_packet_latency > 0, false) AS responded,
         coalesce(synack_latency, 0) + coalesce(ack_latency, 0) + coalesce(first_req_delay, 0) + first_packet_latency AS response_time
  FROM p WHERE d IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM f
)
SELECT day, msisdn, count(*) AS records,
  coalesce(CAST(round(CAST(CAST(sum(data_dl) FILTER (large) / sum(last_content_latency) FILTER (large) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS download_rate,
  coalesce(round(round(CAST(CAST(count(*) FILTER (large AND round(data_dl / (last_content_latency / 1000.0), 2) < 500000) / NULLIF(count(*) FILTER (large), 0) AS VARCHAR) AS DECIMAL(38,20)), 4) * 100, 2), 0.0) AS slow_download_pct,
  CAST(round(CAST(CAST(count(*) FILTER (t = 9 AND responded) / NULLIF(count(*) FILTER (t = 9), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_response_pct,
  CAST(round(CAST(CAST(count(*) FILTER (t = 1 AND responded) / NULLIF(count(*) FILTER (t = 1), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_response_pct,
  CAST(round(CAST(CAST(avg(response_time) FILTER (t = 9 AND responded) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_response_latency,
  CAST(round(CAST(CAST(avg(response_time) FILTER (t = 1 AND responded) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_response_latency
FROM days JOIN f ON d BETWEEN day - INTERVAL 2 DAY AND day
WHERE NOT regexp_full_match(coalesce(msisdn, ''), '\s*')
GROUP BY day, msisdn
