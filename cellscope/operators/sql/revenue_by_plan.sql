WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY msisdn
      ORDER BY contract_end DESC NULLS LAST, contract_start DESC NULLS LAST,
               billing_date DESC NULLS LAST, agreement_id DESC NULLS LAST) AS rn
    FROM contracts
  ) WHERE rn = 1
),
tot AS (SELECT msisdn, sum(revenue) AS total FROM billing GROUP BY msisdn)
SELECT cur.plan_name,
       count(*) AS subscribers,
       count(tot.total) AS billed,
       CAST(sum(tot.total) AS DOUBLE) AS revenue,
       CAST(round(CAST(CAST(CAST(sum(tot.total) AS DOUBLE) / NULLIF(count(tot.total), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_revenue
FROM cur LEFT JOIN tot ON cur.msisdn = tot.msisdn
GROUP BY cur.plan_name
