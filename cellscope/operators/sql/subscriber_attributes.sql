WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY msisdn
      ORDER BY contract_end DESC NULLS LAST, contract_start DESC NULLS LAST,
               billing_date DESC NULLS LAST, agreement_id DESC NULLS LAST) AS rn
    FROM contracts
  ) WHERE rn = 1
)
SELECT msisdn,
       CAST(floor(date_diff('day', CASE WHEN birthday IS NULL OR birthday = '--' THEN NULL
            WHEN birthday LIKE '%-% %:%' THEN CAST(try_strptime(birthday, '%Y-%m-%d %H:%M:%S') AS DATE)
            ELSE CAST(try_strptime(substr(birthday, 1, 8), '%Y%m%d') AS DATE) END, DATE '2018-06-01') / 365.0) AS BIGINT) AS age,
       gender, plan_name, star_level, tenure,
       coalesce(agreement_type = '--', false) AS no_contract,
       coalesce(plan_name LIKE '%融合%' OR plan_name = '智慧沃家', false) AS bundled_plan,
       coalesce(plan_name = '智慧沃家', false) AS home_plan,
       CASE WHEN agreement_type = '--' THEN '--'
            WHEN agreement_type LIKE '%单卡%' THEN '单卡'
            ELSE '其他' END AS contract_class,
       contract_start, contract_end
FROM cur
