WITH visits AS (
    SELECT customer_id, date_trunc('month', paid_on) AS month, min(month) OVER (PARTITION BY customer_id) AS cohort
    FROM redemptions WHERE customer_id IS NOT NULL AND paid_on IS NOT NULL
),
grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(cohort, (SELECT max(month) FROM visits), INTERVAL 1 MONTH)) AS month
    FROM visits GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM grid LEFT JOIN visits USING (cohort, month)
GROUP BY cohort, month, cohort_size
