SELECT msisdn, CAST(starttime AS DATE) AS day, count(*) AS records,
       CAST(sum(data_dl) AS BIGINT) AS dl_bytes, CAST(sum(data_ul) AS BIGINT) AS ul_bytes,
       count(DISTINCT CASE WHEN regexp_matches(app_type, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(app_type, '\s', '', 'g') AS INTEGER) END) AS app_types
FROM http_records WHERE msisdn IS NOT NULL AND msisdn <> ''
GROUP BY 1, 2
