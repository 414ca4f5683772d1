WITH a AS (WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY msisdn
      ORDER BY contract_end DESC NULLS LAST, contract_start DESC NULLS LAST,
               billing_date DESC NULLS LAST, agreement_id DESC NULLS LAST) AS rn
    FROM contracts
  ) WHERE rn = 1
)
SELECT msisdn,
       CAST(floor(date_diff('day', CASE WHEN birthday IS NULL OR birthday = '--' THEN NULL
            WHEN birthday LIKE '%-% %:%' THEN CAST(try_strptime(birthday, '%Y-%m-%d %H:%M:%S') AS DATE)
            ELSE CAST(try_strptime(substr(birthday, 1, 8), '%Y%m%d') AS DATE) END, DATE '2018-06-01') / 365.0) AS BIGINT) AS age,
       gender, plan_name, star_level, tenure,
       coalesce(agreement_type = '--', false) AS no_contract,
       coalesce(plan_name LIKE '%融合%' OR plan_name = '智慧沃家', false) AS bundled_plan,
       coalesce(plan_name = '智慧沃家', false) AS home_plan,
       CASE WHEN agreement_type = '--' THEN '--'
            WHEN agreement_type LIKE '%单卡%' THEN '单卡'
            ELSE '其他' END AS contract_class,
       contract_start, contract_end
FROM cur),
b AS (SELECT msisdn,
       CAST(CASE WHEN sum(revenue) < 50 THEN 1 ELSE 2 END AS INTEGER) AS spend_tier,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       coalesce(string_agg(service_type, ',' ORDER BY service_type), '') AS service_types
FROM billing GROUP BY msisdn),
t AS (WITH p AS (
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
  coalesce(CAST(round(CAST(CAST(sum(data_dl) FILTER (WHERE large) / sum(last_content_latency) FILTER (WHERE large) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS download_rate,
  coalesce(CAST(round(CAST(CAST(CAST(round(CAST(CAST((count(*) FILTER (WHERE large AND CAST(round(CAST(CAST(data_dl / (NULLIF(last_content_latency, 0) / 1000.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) < 500000)) / NULLIF(count(*) FILTER (WHERE large), 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS slow_download_pct,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE pay AND responded)) / NULLIF(count(*) FILTER (WHERE pay), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_response_pct,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE pay AND displayed)) / NULLIF(count(*) FILTER (WHERE pay), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_display_pct,
  CAST(round(CAST(CAST(avg(setup + first_packet_latency) FILTER (WHERE pay AND responded) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_response_latency,
  CAST(round(CAST(CAST(avg(setup + last_content_latency) FILTER (WHERE pay AND displayed) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_display_latency,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE im AND responded)) / NULLIF(count(*) FILTER (WHERE im), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_response_pct,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE im AND displayed)) / NULLIF(count(*) FILTER (WHERE im), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_display_pct,
  CAST(round(CAST(CAST(avg(setup + first_packet_latency) FILTER (WHERE im AND responded) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_response_latency,
  CAST(round(CAST(CAST(avg(setup + last_content_latency) FILTER (WHERE im AND displayed) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_display_latency,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE pay AND connected)) / NULLIF(count(*) FILTER (WHERE pay AND tcp), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_tcp_pct,
  CAST(round(CAST(CAST(avg(handshake) FILTER (WHERE pay AND connected) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pay_tcp_latency,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE im AND connected)) / NULLIF(count(*) FILTER (WHERE im AND tcp), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_tcp_pct,
  CAST(round(CAST(CAST(avg(handshake) FILTER (WHERE im AND connected) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS im_tcp_latency,
  count(*) FILTER (WHERE coalesce(t = 9 OR (t = 15 AND st IN (3,6,8,11,14,15,16,26,64,69,70,71,81,91,92,93,97,98,101,102,104)) OR (t = 17 AND st IN (2,98)), false)) AS shopping_count,
  count(*) FILTER (WHERE coalesce((t = 2 AND st IN (2,19,34,44,45,46,47,48,53,54,56,57,58,59,60,62,63)) OR (t = 15 AND st IN (30,31,32,33,34,35,36,37,38,39,40,41,42,43,44,45,46,47,76,77,78,79,80)), false)) AS news_count,
  count(*) FILTER (WHERE coalesce(t = 8 OR (t = 15 AND st IN (117,118,119,120,121,122,123,124,125,126)) OR (t = 17 AND st IN (32,85)), false)) AS games_count,
  count(*) FILTER (WHERE coalesce(t = 5 OR (t = 12 AND st IN (2,6,7,10,11,12,15,21,22,23,25)) OR (t = 17 AND st IN (30,51,99)) OR (t = 19 AND st IN (52,76,111)), false)) AS video_count,
  count(*) FILTER (WHERE coalesce(t IN (1,3,11,13,14) OR (t = 17 AND st IN (3,19,28,71,76,81,92)) OR (t = 19 AND st IN (18,119)), false)) AS social_count,
  count(*) FILTER (WHERE coalesce(t IN (4,6,7,10,16,18) OR (t = 2 AND st NOT IN (2,19,34,44,45,46,47,48,53,54,56,57,58,59,60,62,63)) OR (t = 12 AND st NOT IN (2,6,7,10,11,12,15,21,22,23,25)) OR (t = 15 AND st NOT IN (3,6,8,11,14,15,16,26,64,69,70,71,81,91,92,93,97,98,101,102,104,30,31,32,33,34,35,36,37,38,39,40,41,42,43,44,45,46,47,76,77,78,79,80,117,118,119,120,121,122,123,124,125,126)) OR (t = 17 AND st NOT IN (2,98,32,85,30,51,99,3,19,28,71,76,81,92)) OR (t = 19 AND st NOT IN (52,76,111)), false)) AS other_count
FROM f GROUP BY msisdn),
l AS (WITH d AS (WITH h AS (SELECT eci, scenario FROM sites WHERE scenario LIKE '%医院%'),
j AS (SELECT s.* FROM signalling s LEFT JOIN h ON s.eci = h.eci)
SELECT imsi, msisdn,
       count(*) FILTER (WHERE (CASE WHEN regexp_matches(procedure_type, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(procedure_type, '\s', '', 'g') AS INTEGER) END) = 21 AND (CASE WHEN regexp_matches(release_cause, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(release_cause, '\s', '', 'g') AS INTEGER) END) IN (20, 23, 24, 28) AND release_time IS NOT NULL AND trim(release_time) <> '') AS drop_count
FROM j GROUP BY imsi, msisdn),
r AS (WITH j AS (
  SELECT m.imsi, m.rsrp, m.rsrq, s.site_type
  FROM measurements m LEFT JOIN sites s ON m.eci = s.eci
)
SELECT imsi,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST((count(*) FILTER (WHERE rsrp >= -105)) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 0) AS DOUBLE) AS rsrp_good_pct,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST((count(*) FILTER (WHERE rsrp >= -115 AND rsrp < -105)) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 0) AS DOUBLE) AS rsrp_fair_pct,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST((count(*) FILTER (WHERE rsrp < -115)) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 0) AS DOUBLE) AS rsrp_poor_pct,
       CAST(round(CAST(CAST(avg(rsrp) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_rsrp,
       CAST(round(CAST(CAST(avg(rsrq) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_rsrq,
       CAST(round(CAST(CAST(CAST(round(CAST(CAST((count(*) FILTER (WHERE site_type = 'INDOOR')) / count(*) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 0) AS DOUBLE) AS indoor_pct
FROM j GROUP BY imsi)
SELECT d.imsi, d.msisdn, d.drop_count, r.rsrp_good_pct, r.rsrp_fair_pct, r.rsrp_poor_pct,
       r.avg_rsrp, r.avg_rsrq, r.indoor_pct
FROM d LEFT JOIN r ON d.imsi = r.imsi)
SELECT a.msisdn, a.age, a.gender, a.plan_name, a.star_level, a.tenure, a.no_contract, a.bundled_plan,
       a.home_plan, a.contract_class, a.contract_start, a.contract_end,
       b.spend_tier, b.total_revenue, b.service_types,
       t.download_rate, t.pay_response_pct, t.pay_display_pct, t.pay_response_latency,
       t.pay_display_latency, t.im_response_pct, t.im_display_pct, t.im_response_latency,
       t.im_display_latency, t.pay_tcp_pct, t.pay_tcp_latency, t.im_tcp_pct, t.im_tcp_latency,
       t.slow_download_pct, t.shopping_count, t.news_count, t.games_count, t.video_count,
       t.social_count, t.other_count,
       l.imsi, l.drop_count, l.rsrp_good_pct, l.rsrp_fair_pct, l.rsrp_poor_pct, l.avg_rsrp,
       l.avg_rsrq, l.indoor_pct
FROM a LEFT JOIN b ON a.msisdn = b.msisdn
       LEFT JOIN t ON a.msisdn = t.msisdn
       LEFT JOIN l ON a.msisdn = l.msisdn
