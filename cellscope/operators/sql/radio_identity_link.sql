WITH d AS (WITH h AS (SELECT eci, scenario FROM sites WHERE scenario LIKE '%医院%'),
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
FROM d LEFT JOIN r ON d.imsi = r.imsi
