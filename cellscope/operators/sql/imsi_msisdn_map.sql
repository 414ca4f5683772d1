-- Of two fractions of a second, the first counts.
WITH r AS (
  SELECT *, CASE WHEN regexp_matches(release_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.(\d{3}|\d{6}\.\d{3})$')
                 THEN try_strptime(regexp_replace(release_time, '(\.\d{3})\d{3}\.\d{3}$', '\1'), '%Y-%m-%d %H:%M:%S.%g') END AS t
  FROM signalling
)
SELECT imsi, msisdn, count(*) AS events, min(t) AS first_release, max(t) AS last_release
FROM r
WHERE msisdn IS NOT NULL AND trim(msisdn) <> '' AND imsi IS NOT NULL AND trim(imsi) <> ''
GROUP BY imsi, msisdn
