SELECT eci, count(*) AS samples,
       CAST(round(CAST(CAST((count(*) FILTER (WHERE rsrp >= -105)) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS rsrp_good_pct,
       CAST(round(CAST(CAST((count(*) FILTER (WHERE rsrp >= -115 AND rsrp < -105)) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS rsrp_fair_pct,
       CAST(round(CAST(CAST((count(*) FILTER (WHERE rsrp < -115)) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS rsrp_poor_pct,
       CAST(round(CAST(CAST(avg(rsrp) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_rsrp,
       count(DISTINCT CASE WHEN imsi IS NOT NULL AND trim(imsi) <> '' THEN imsi END) AS sims,
       eci IN (SELECT eci FROM sites) AS known_cell
FROM measurements GROUP BY eci
