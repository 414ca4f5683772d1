WITH p AS (
  SELECT imsi, eci, count(*) AS n FROM measurements
  WHERE imsi IS NOT NULL AND trim(imsi) <> '' GROUP BY imsi, eci
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY imsi) AS samples, count(*) OVER (PARTITION BY imsi) AS cells,
         row_number() OVER (PARTITION BY imsi ORDER BY n DESC, eci ASC) AS rn
  FROM p
)
SELECT imsi, eci AS home_eci, n AS home_samples, CAST(samples AS BIGINT) AS samples,
       CAST(round(CAST(CAST(n / samples AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS home_share, cells
FROM r WHERE rn = 1
