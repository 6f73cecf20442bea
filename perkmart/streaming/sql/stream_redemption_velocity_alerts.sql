SELECT customer_id, paid_on - back::INT AS period_start, period_start + 6 AS period_end,
       count(DISTINCT cart_id) AS carts
FROM redemptions, range(7) days(back)
WHERE customer_id IS NOT NULL AND paid_on IS NOT NULL
GROUP BY customer_id, period_start HAVING carts >= 8
