-- Each drop with the web record of its SIM that is latest at or before it, if within an hour.
WITH drops AS (
  SELECT row_number() OVER () AS id, imsi,
         try_strptime(regexp_replace(release_time, '(\.\d{3})\d{3}\.\d{3}$', '\1'), '%Y-%m-%d %H:%M:%S.%g') AS at
  FROM signalling
  WHERE try_cast(trim(procedure_type) AS INTEGER) = 21 AND try_cast(trim(release_cause) AS INTEGER) IN (20, 23, 24, 28)
    AND NOT regexp_full_match(coalesce(imsi, ''), '\s*')
    AND regexp_full_match(release_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.(\d{3}|\d{6}\.\d{3})')
), matched AS (
  SELECT d.id, d.imsi, h.starttime, try_cast(trim(h.app_type) AS INTEGER) AS app_type,
         row_number() OVER (PARTITION BY d.id ORDER BY h.starttime DESC NULLS LAST, try_cast(trim(h.app_type) AS INTEGER) NULLS LAST) AS rn
  FROM drops d LEFT JOIN http_records h
    ON h.imsi = d.imsi AND h.starttime <= d.at AND h.starttime >= d.at - INTERVAL 1 HOUR
  WHERE d.at IS NOT NULL
)
SELECT starttime IS NOT NULL AS web_active, app_type, count(*) AS drops, count(DISTINCT imsi) AS sims
FROM matched WHERE rn = 1
GROUP BY 1, 2
