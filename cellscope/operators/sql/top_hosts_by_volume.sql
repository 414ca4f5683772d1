WITH h AS (
  SELECT lower(regexp_replace(host, '^\s+|\s+$', '', 'g')) AS host, data_dl, msisdn
  FROM http_records WHERE host IS NOT NULL AND NOT regexp_matches(host, '^\s*$')
), g AS (
  SELECT host, CAST(coalesce(sum(data_dl), 0) AS BIGINT) AS dl_bytes, count(*) AS records,
         count(DISTINCT CASE WHEN msisdn IS NOT NULL AND NOT regexp_matches(msisdn, '^\s*$') THEN msisdn END) AS subscribers
  FROM h GROUP BY host
)
SELECT CAST(row_number() OVER (ORDER BY dl_bytes DESC, host ASC) AS INTEGER) AS rank, host, dl_bytes, records, subscribers
FROM g ORDER BY dl_bytes DESC, host ASC LIMIT 50
