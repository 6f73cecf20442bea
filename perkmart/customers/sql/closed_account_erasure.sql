WITH closed AS (
    SELECT customer_id
    FROM (FROM versions WHERE customer_id IS NOT NULL
          QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY customer_history_id DESC NULLS LAST) = 1)
    GROUP BY customer_id HAVING bool_and(folded_status IS NOT DISTINCT FROM 'closed')
)
SELECT 'customer_history' AS table_name, customer_id, count(*) AS row_count,
       NULL::BIGINT AS cards, NULL::DOUBLE AS amount
FROM customer_history ANTI JOIN closed USING (customer_id) GROUP BY customer_id
UNION ALL
SELECT 'voucher_redemption', if(c.customer_id IS NULL, r.customer_id, NULL), count(*),
       count(DISTINCT customer_number) FILTER (c.customer_id IS NULL), ifnull(sum(point_cost), 0)
FROM voucher_redemption r LEFT JOIN closed c ON c.customer_id = r.customer_id GROUP BY 2
UNION ALL
SELECT 'voucher_sales', if(c.customer_id IS NULL, s.customer_id, NULL), count(*), NULL,
       ifnull(sum(voucher_discount), 0)
FROM voucher_sales s LEFT JOIN closed c ON c.customer_id = s.customer_id GROUP BY 2
