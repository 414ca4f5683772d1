WITH a AS (
  SELECT ds, starttime,
         CASE WHEN regexp_matches(ds, '^[0-9]{8}$') AND regexp_matches(hs, '^[0-9]{2}$')
              THEN try_strptime(ds || hs, '%Y%m%d%H') END AS arrival
  FROM http_records
)
SELECT ds, count(*) AS records,
       count(*) FILTER (WHERE arrival >= starttime + INTERVAL 2 HOUR) AS late_records,
       max(CAST(floor(epoch_us(arrival - starttime) / 3600000000.0) AS BIGINT)) AS max_delay_hours
FROM a WHERE arrival IS NOT NULL GROUP BY ds
