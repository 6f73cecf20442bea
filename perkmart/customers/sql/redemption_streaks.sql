WITH gaps AS (
    SELECT *, paid_on - lag(paid_on) OVER (PARTITION BY customer_id ORDER BY paid_on) AS gap
    FROM redemptions WHERE customer_id IS NOT NULL AND paid_on IS NOT NULL
)
SELECT customer_id, streak_no, min(paid_on) AS start_date, max(paid_on) AS end_date,
       count(DISTINCT paid_on) AS active_days, count(DISTINCT cart_id) AS carts,
       count(DISTINCT voucher_id) AS campaigns
FROM (SELECT *, (sum(if(gap <= 7, 0, 1)) OVER (PARTITION BY customer_id ORDER BY paid_on))::INT AS streak_no FROM gaps)
GROUP BY customer_id, streak_no
