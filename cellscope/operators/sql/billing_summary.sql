SELECT msisdn,
       CAST(CASE WHEN sum(revenue) < 50 THEN 1 ELSE 2 END AS INTEGER) AS spend_tier,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       coalesce(string_agg(service_type, ',' ORDER BY service_type), '') AS service_types
FROM billing GROUP BY msisdn
