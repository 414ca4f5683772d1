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
), hc AS (SELECT DISTINCT eci FROM sites WHERE scenario LIKE '%医院%'),
j AS (SELECT f.*, coalesce(f.eci IN (SELECT eci FROM hc), false) AS hospital FROM f),
g AS (SELECT hospital, count(*) AS records,
        count(*) FILTER (WHERE responded) AS r, count(*) FILTER (WHERE displayed) AS d FROM j GROUP BY hospital)
SELECT b.hospital, coalesce(g.records, 0) AS records,
  CAST(round(CAST(CAST(g.r / NULLIF(g.records, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS response_pct,
  CAST(round(CAST(CAST(g.d / NULLIF(g.records, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS display_pct
FROM (SELECT true AS hospital UNION ALL SELECT false) b LEFT JOIN g ON b.hospital = g.hospital
