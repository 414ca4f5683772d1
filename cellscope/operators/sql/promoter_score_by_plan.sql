WITH r AS (
  SELECT msisdn, score FROM (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY survey_time DESC, response_id DESC) AS rn
    FROM survey_responses WHERE score IS NOT NULL
  ) WHERE rn = 1
),
cur AS (
  SELECT msisdn, plan_name FROM (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY contract_end DESC NULLS LAST,
      contract_start DESC NULLS LAST, billing_date DESC NULLS LAST, agreement_id DESC NULLS LAST) AS rn
    FROM contracts) WHERE rn = 1
)
SELECT cur.plan_name, count(*) AS respondents, count(*) FILTER (WHERE score >= 9) AS promoters,
       count(*) FILTER (WHERE score <= 6) AS detractors,
       CAST(round(CAST(CAST(((count(*) FILTER (WHERE score >= 9)) - (count(*) FILTER (WHERE score <= 6))) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS promoter_score
FROM r LEFT JOIN cur ON r.msisdn = cur.msisdn GROUP BY cur.plan_name
