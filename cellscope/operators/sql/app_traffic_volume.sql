SELECT CASE WHEN regexp_matches(app_type, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(app_type, '\s', '', 'g') AS INTEGER) END AS app_type, count(*) AS records,
  count(DISTINCT CASE WHEN msisdn IS NOT NULL AND msisdn <> '' THEN msisdn END) AS subscribers,
  CAST(sum(data_dl) AS BIGINT) AS dl_bytes, CAST(sum(data_ul) AS BIGINT) AS ul_bytes
FROM http_records GROUP BY 1
