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
    coalesce(synack_latency, 0) + coalesce(ack_latency, 0) AS handshake,
    coalesce(synack_latency, 0) + coalesce(ack_latency, 0) + coalesce(first_req_delay, 0) AS setup,
    coalesce(l4 = 0, false) AS tcp,
    coalesce(l4 = 0 AND tcf = 0, false) AS connected,
    coalesce(t = 9, false) AS pay,
    coalesce(t = 1, false) AS im
  FROM p
)
SELECT msisdn,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE pay AND responded)) / NULLIF(count(*) FILTER (WHERE pay), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_response_pct,CAST(round(CAST(CAST((count(*) FILTER (WHERE pay AND displayed)) / NULLIF(count(*) FILTER (WHERE pay), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_display_pct,CAST(round(CAST(CAST(avg(setup + first_packet_latency) FILTER (WHERE pay AND responded) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_response_latency,CAST(round(CAST(CAST(avg(setup + last_content_latency) FILTER (WHERE pay AND displayed) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_display_latency,CAST(round(CAST(CAST((count(*) FILTER (WHERE im AND responded)) / NULLIF(count(*) FILTER (WHERE im), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_response_pct,CAST(round(CAST(CAST((count(*) FILTER (WHERE im AND displayed)) / NULLIF(count(*) FILTER (WHERE im), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_display_pct,CAST(round(CAST(CAST(avg(setup + first_packet_latency) FILTER (WHERE im AND responded) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_response_latency,CAST(round(CAST(CAST(avg(setup + last_content_latency) FILTER (WHERE im AND displayed) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_display_latency
FROM f GROUP BY msisdn
