SELECT CAST(floor(longitude * 100) AS BIGINT) AS lon_bin, CAST(floor(latitude * 100) AS BIGINT) AS lat_bin,
       count(*) AS samples,
       CAST(round(CAST(CAST(avg(rsrp) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_rsrp,
       CAST(round(CAST(CAST((count(*) FILTER (WHERE rsrp < -115)) / NULLIF(count(rsrp), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS poor_pct
FROM measurements WHERE longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY 1, 2
