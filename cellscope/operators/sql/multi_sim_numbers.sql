SELECT msisdn, count(DISTINCT imsi) AS sims, string_agg(DISTINCT imsi, ',' ORDER BY imsi) AS imsis
FROM signalling
WHERE msisdn IS NOT NULL AND trim(msisdn) <> '' AND imsi IS NOT NULL AND trim(imsi) <> ''
GROUP BY msisdn HAVING count(DISTINCT imsi) >= 2
