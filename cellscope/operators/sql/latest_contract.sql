SELECT msisdn, birthday, gender, plan_name, star_level, tenure, agreement_type,
       contract_start, contract_end, billing_date, agreement_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY msisdn
    ORDER BY contract_end DESC NULLS LAST, contract_start DESC NULLS LAST,
             billing_date DESC NULLS LAST, agreement_id DESC NULLS LAST) AS rn
  FROM contracts
) WHERE rn = 1
