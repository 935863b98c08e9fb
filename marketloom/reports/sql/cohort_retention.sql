-- needs: customer_lines
WITH visits AS (
    SELECT customer_unique_id AS person, date_id,
           date_trunc('month', min(date_id) OVER (PARTITION BY person))::DATE AS cohort_month
    FROM customer_lines
    WHERE person IS NOT NULL AND date_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, date_id) AS cohort_index,
       count(DISTINCT person) AS active_customers, people AS cohort_size,
       round((100 * active_customers / people)::DECIMAL(28, 10), 2) AS retention_rate_pct
FROM (SELECT *, count(DISTINCT person) OVER (PARTITION BY cohort_month) AS people FROM visits)
GROUP BY cohort_month, cohort_index, people
