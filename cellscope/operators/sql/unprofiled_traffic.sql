WITH b AS (SELECT DISTINCT msisdn FROM billing WHERE msisdn IS NOT NULL AND msisdn <> ''),
h AS (SELECT msisdn, count(*) AS n FROM http_records WHERE msisdn IS NOT NULL AND msisdn <> '' GROUP BY msisdn),
s AS (SELECT DISTINCT msisdn FROM signalling WHERE msisdn IS NOT NULL AND msisdn <> ''),
allm AS (SELECT msisdn FROM b UNION SELECT msisdn FROM h UNION SELECT msisdn FROM s)
SELECT allm.msisdn,
       allm.msisdn IN (SELECT msisdn FROM b) AS in_billing,
       allm.msisdn IN (SELECT msisdn FROM h) AS in_http,
       allm.msisdn IN (SELECT msisdn FROM s) AS in_signalling,
       CAST(coalesce(h.n, 0) AS BIGINT) AS http_rows
FROM allm LEFT JOIN h ON allm.msisdn = h.msisdn
WHERE allm.msisdn NOT IN (SELECT msisdn FROM contracts WHERE msisdn IS NOT NULL)
