WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY msisdn
      ORDER BY contract_end DESC NULLS LAST, contract_start DESC NULLS LAST,
               billing_date DESC NULLS LAST, agreement_id DESC NULLS LAST) AS rn
    FROM contracts
  ) WHERE rn = 1
),
a AS (SELECT msisdn, CAST(floor(date_diff('day', CASE WHEN birthday IS NULL OR birthday = '--' THEN NULL
            WHEN birthday LIKE '%-% %:%' THEN CAST(try_strptime(birthday, '%Y-%m-%d %H:%M:%S') AS DATE)
            ELSE CAST(try_strptime(substr(birthday, 1, 8), '%Y%m%d') AS DATE) END, DATE '2018-06-01') / 365.0) AS BIGINT) AS age FROM cur),
t AS (SELECT msisdn, CAST(CASE WHEN sum(revenue) < 50 THEN 1 ELSE 2 END AS INTEGER) AS spend_tier FROM billing GROUP BY msisdn)
SELECT CAST(floor(a.age / 10.0) * 10 AS BIGINT) AS age_band, t.spend_tier, count(*) AS subscribers
FROM a LEFT JOIN t ON a.msisdn = t.msisdn
GROUP BY 1, 2
