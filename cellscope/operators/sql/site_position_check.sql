WITH cells AS (
  SELECT eci, count(*) AS samples, median(longitude) AS lon, median(latitude) AS lat
  FROM measurements
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
  GROUP BY eci
)
SELECT c.eci, any_value(c.samples) AS samples, any_value(c.lon) AS measured_longitude, any_value(c.lat) AS measured_latitude,
       min(6371.0 * 2 * asin(sqrt(pow(sin(radians(s.latitude - c.lat) / 2), 2)
         + cos(radians(c.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - c.lon) / 2), 2)))) AS distance_km
FROM cells c LEFT JOIN sites s ON s.eci = c.eci AND s.longitude IS NOT NULL AND s.latitude IS NOT NULL
GROUP BY c.eci
