WITH p AS (
  SELECT msisdn, CAST(starttime AS DATE) AS day, eci, count(*) AS n
  FROM http_records WHERE msisdn IS NOT NULL AND msisdn <> '' AND eci IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY msisdn, day) AS records, count(*) OVER (PARTITION BY msisdn, day) AS cells,
         row_number() OVER (PARTITION BY msisdn, day ORDER BY n DESC, eci ASC) AS rn
  FROM p
)
SELECT msisdn, day, CAST(records AS BIGINT) AS records, cells, eci AS top_eci, CAST(round(CAST(CAST(n / records AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS top_share
FROM r WHERE rn = 1
