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
), c AS (
SELECT CAST(hour(starttime) AS INTEGER) AS hour,
  count(*) FILTER (WHERE coalesce(t = 9 OR (t = 15 AND st IN (3,6,8,11,14,15,16,26,64,69,70,71,81,91,92,93,97,98,101,102,104)) OR (t = 17 AND st IN (2,98)), false)) AS shopping_count,count(*) FILTER (WHERE coalesce((t = 2 AND st IN (2,19,34,44,45,46,47,48,53,54,56,57,58,59,60,62,63)) OR (t = 15 AND st IN (30,31,32,33,34,35,36,37,38,39,40,41,42,43,44,45,46,47,76,77,78,79,80)), false)) AS news_count,count(*) FILTER (WHERE coalesce(t = 8 OR (t = 15 AND st IN (117,118,119,120,121,122,123,124,125,126)) OR (t = 17 AND st IN (32,85)), false)) AS games_count,count(*) FILTER (WHERE coalesce(t = 5 OR (t = 12 AND st IN (2,6,7,10,11,12,15,21,22,23,25)) OR (t = 17 AND st IN (30,51,99)) OR (t = 19 AND st IN (52,76,111)), false)) AS video_count,count(*) FILTER (WHERE coalesce(t IN (1,3,11,13,14) OR (t = 17 AND st IN (3,19,28,71,76,81,92)) OR (t = 19 AND st IN (18,119)), false)) AS social_count,count(*) FILTER (WHERE coalesce(t IN (4,6,7,10,16,18) OR (t = 2 AND st NOT IN (2,19,34,44,45,46,47,48,53,54,56,57,58,59,60,62,63)) OR (t = 12 AND st NOT IN (2,6,7,10,11,12,15,21,22,23,25)) OR (t = 15 AND st NOT IN (3,6,8,11,14,15,16,26,64,69,70,71,81,91,92,93,97,98,101,102,104,30,31,32,33,34,35,36,37,38,39,40,41,42,43,44,45,46,47,76,77,78,79,80,117,118,119,120,121,122,123,124,125,126)) OR (t = 17 AND st NOT IN (2,98,32,85,30,51,99,3,19,28,71,76,81,92)) OR (t = 19 AND st NOT IN (52,76,111)), false)) AS other_count
FROM f GROUP BY 1)
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(c.shopping_count, 0) AS shopping_count, coalesce(c.news_count, 0) AS news_count, coalesce(c.games_count, 0) AS games_count, coalesce(c.video_count, 0) AS video_count, coalesce(c.social_count, 0) AS social_count, coalesce(c.other_count, 0) AS other_count
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h LEFT JOIN c ON h.hour = c.hour
