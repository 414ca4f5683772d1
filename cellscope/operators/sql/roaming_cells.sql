WITH pairs AS (
  SELECT imsi, eci, count(*) AS n FROM regional_measurements
  WHERE NOT regexp_full_match(coalesce(imsi, ''), '\s*') GROUP BY imsi, eci
), homes AS (
  SELECT imsi, eci AS home FROM pairs QUALIFY row_number() OVER (PARTITION BY imsi ORDER BY n DESC, eci) = 1
), cities AS (
  SELECT eci, min(city) AS city FROM regional_sites WHERE NOT regexp_full_match(coalesce(city, ''), '\s*') GROUP BY eci
), visits AS (
  SELECT p.eci, c.city, p.imsi, p.n, h.city AS home_city, coalesce(h.city <> c.city, false) AS visiting
  FROM pairs p JOIN cities c USING (eci) JOIN homes USING (imsi) LEFT JOIN cities h ON h.eci = homes.home
)
SELECT eci, city, count(*) AS sims, count(*) FILTER (visiting) AS visiting_sims,
       CAST(sum(n) FILTER (visiting) AS BIGINT) AS visiting_samples, count(DISTINCT home_city) FILTER (visiting) AS home_cities
FROM visits GROUP BY eci, city HAVING count(*) FILTER (visiting) > 0
