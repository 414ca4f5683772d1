WITH j AS (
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
FROM j GROUP BY imsi
