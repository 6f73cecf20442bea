WITH months AS (
    SELECT store_code, date_trunc('month', sold_on) AS month, count(*) AS vouchers,
           count(DISTINCT trimmed_id) AS transactions, count(DISTINCT spender_id) AS spenders,
           ifnull(sum(share * net), 0) AS net_sales
    FROM linked WHERE transaction_id IS NOT NULL GROUP BY 1, 2
)
SELECT m.store_code, strftime(m.month, '%Y-%m') AS used_month, m.vouchers, m.transactions, m.spenders,
       m.net_sales, p.net_sales AS previous_net_sales
FROM months m
LEFT JOIN months p ON p.store_code IS NOT DISTINCT FROM m.store_code AND p.month + INTERVAL 1 MONTH = m.month
