WITH p AS (
  SELECT eci, CAST(hour(starttime) AS INTEGER) AS hour, count(*) AS n
  FROM http_records GROUP BY eci, hour(starttime)
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY eci) AS records,
         row_number() OVER (PARTITION BY eci ORDER BY n DESC, hour ASC) AS rn
  FROM p
)
SELECT eci, hour AS busy_hour, n AS busy_records, CAST(records AS BIGINT) AS records,
       CAST(round(CAST(CAST(n / records AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS busy_share
FROM r WHERE rn = 1
