WITH p AS (
  SELECT msisdn, eci, CASE WHEN regexp_matches(app_type, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(app_type, '\s', '', 'g') AS INTEGER) END AS t, CASE WHEN regexp_matches(app_subtype, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(app_subtype, '\s', '', 'g') AS INTEGER) END AS st,
         CASE WHEN regexp_matches(l4_protocol, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(l4_protocol, '\s', '', 'g') AS INTEGER) END AS l4, CASE WHEN regexp_matches(tcp_conn_flag, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(tcp_conn_flag, '\s', '', 'g') AS INTEGER) END AS tcf, CASE WHEN regexp_matches(http_status, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(http_status, '\s', '', 'g') AS INTEGER) END AS status,
         data_dl, data_ul, synack_latency, ack_latency, first_req_delay,
         first_packet_latency, last_content_latency, starttime
  FROM http_records
), f AS (
  SELECT *,
    coalesce(data_dl >= 200000 AND last_content_latency > 0, false) AS large,
    coalesce(status < 400 AND first_packet_latency > 0, false) AS responded,
    coalesce(status < 400 AND last_content_latency > 0, false) AS displayed,
    synack_latency + ack_latency AS handshake,
    synack_latency + ack_latency + first_req_delay AS setup,
    coalesce(l4 = 0, false) AS tcp,
    coalesce(l4 = 0 AND tcf = 0, false) AS connected,
    coalesce(t = 9, false) AS pay,
    coalesce(t = 1, false) AS im
  FROM p
)
SELECT msisdn,
  coalesce(CAST(round(CAST(CAST(sum(data_dl) FILTER (WHERE large) / sum(last_content_latency) FILTER (WHERE large) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS download_rate,
  coalesce(CAST(round(CAST(CAST(CAST(round(CAST(CAST((count(*) FILTER (WHERE large AND CAST(round(CAST(CAST(data_dl / (NULLIF(last_content_latency, 0) / 1000.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) < 500000)) / NULLIF(count(*) FILTER (WHERE large), 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS slow_download_pct,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE pay AND responded)) / NULLIF(count(*) FILTER (WHERE pay), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_response_pct,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE pay AND displayed)) / NULLIF(count(*) FILTER (WHERE pay), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_display_pct,
  CAST(round(CAST(CAST(coalesce(sum(setup + first_packet_latency) FILTER (WHERE pay AND responded), 0) / NULLIF(count(*) FILTER (WHERE pay AND responded), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_response_latency,
  CAST(round(CAST(CAST(coalesce(sum(setup + last_content_latency) FILTER (WHERE pay AND displayed), 0) / NULLIF(count(*) FILTER (WHERE pay AND displayed), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_display_latency,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE im AND responded)) / NULLIF(count(*) FILTER (WHERE im), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_response_pct,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE im AND displayed)) / NULLIF(count(*) FILTER (WHERE im), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_display_pct,
  CAST(round(CAST(CAST(coalesce(sum(setup + first_packet_latency) FILTER (WHERE im AND responded), 0) / NULLIF(count(*) FILTER (WHERE im AND responded), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_response_latency,
  CAST(round(CAST(CAST(coalesce(sum(setup + last_content_latency) FILTER (WHERE im AND displayed), 0) / NULLIF(count(*) FILTER (WHERE im AND displayed), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_display_latency,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE pay AND connected)) / NULLIF(count(*) FILTER (WHERE pay AND tcp), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_tcp_pct,
  CAST(round(CAST(CAST(coalesce(sum(handshake) FILTER (WHERE pay AND connected), 0) / NULLIF(count(*) FILTER (WHERE pay AND connected), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_tcp_latency,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE im AND connected)) / NULLIF(count(*) FILTER (WHERE im AND tcp), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_tcp_pct,
  CAST(round(CAST(CAST(coalesce(sum(handshake) FILTER (WHERE im AND connected), 0) / NULLIF(count(*) FILTER (WHERE im AND connected), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_tcp_latency,
  count(*) FILTER (WHERE coalesce(t = 9 OR (t = 15 AND st IN (3,6,8,11,14,15,16,26,64,69,70,71,81,91,92,93,97,98,101,102,104)) OR (t = 17 AND st IN (2,98)), false)) AS shopping_count,
  count(*) FILTER (WHERE coalesce((t = 2 AND st IN (2,19,34,44,45,46,47,48,53,54,56,57,58,59,60,62,63)) OR (t = 15 AND st IN (30,31,32,33,34,35,36,37,38,39,40,41,42,43,44,45,46,47,76,77,78,79,80)), false)) AS news_count,
  count(*) FILTER (WHERE coalesce(t = 8 OR (t = 15 AND st IN (117,118,119,120,121,122,123,124,125,126)) OR (t = 17 AND st IN (32,85)), false)) AS games_count,
  count(*) FILTER (WHERE coalesce(t = 5 OR (t = 12 AND st IN (2,6,7,10,11,12,15,21,22,23,25)) OR (t = 17 AND st IN (30,51,99)) OR (t = 19 AND st IN (52,76,111)), false)) AS video_count,
  count(*) FILTER (WHERE coalesce(t IN (1,3,11,13,14) OR (t = 17 AND st IN (3,19,28,71,76,81,92)) OR (t = 19 AND st IN (18,119)), false)) AS social_count,
  count(*) FILTER (WHERE coalesce(t IN (4,6,7,10,16,18) OR (t = 2 AND coalesce(st NOT IN (2,19,34,44,45,46,47,48,53,54,56,57,58,59,60,62,63), true)) OR (t = 12 AND coalesce(st NOT IN (2,6,7,10,11,12,15,21,22,23,25), true)) OR (t = 15 AND coalesce(st NOT IN (3,6,8,11,14,15,16,26,64,69,70,71,81,91,92,93,97,98,101,102,104,30,31,32,33,34,35,36,37,38,39,40,41,42,43,44,45,46,47,76,77,78,79,80,117,118,119,120,121,122,123,124,125,126), true)) OR (t = 17 AND coalesce(st NOT IN (2,98,32,85,30,51,99,3,19,28,71,76,81,92), true)) OR (t = 19 AND coalesce(st NOT IN (52,76,111), true)), false)) AS other_count
FROM f GROUP BY msisdn
