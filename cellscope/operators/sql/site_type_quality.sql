WITH j AS (SELECT m.rsrp, m.rsrq, s.site_type FROM measurements m LEFT JOIN sites s ON m.eci = s.eci)
SELECT site_type, count(*) AS samples,
       CAST(round(CAST(CAST(avg(rsrp) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_rsrp,
       CAST(round(CAST(CAST(avg(rsrq) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_rsrq,
       CAST(round(CAST(CAST((count(*) FILTER (WHERE rsrp < -115)) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS poor_pct
FROM j GROUP BY site_type
