SELECT eci, count(*) AS rows,
       count(DISTINCT (eci, site_name, site_type, scenario, longitude, latitude, city)) AS distinct_rows,
       count(DISTINCT (site_type, scenario)) > 1 AS conflicting
FROM sites GROUP BY eci HAVING count(*) >= 2
