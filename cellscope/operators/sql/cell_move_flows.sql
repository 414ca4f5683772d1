-- A move is a record whose predecessor on the same SIM, at most an hour earlier, is on another cell.
WITH r AS (
  SELECT imsi, eci, starttime,
         lag(eci) OVER w AS from_eci, lag(starttime) OVER w AS from_time
  FROM http_records
  WHERE NOT regexp_full_match(coalesce(imsi, ''), '\s*') AND NOT regexp_full_match(coalesce(eci, ''), '\s*')
  WINDOW w AS (PARTITION BY imsi ORDER BY starttime, eci)
)
SELECT from_eci, eci AS to_eci, count(*) AS moves, count(DISTINCT imsi) AS sims
FROM r
WHERE from_eci <> eci AND starttime - from_time <= INTERVAL 1 HOUR
GROUP BY from_eci, eci
