WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY voucher_id) AS customers
    FROM (SELECT DISTINCT customer_id, voucher_id FROM voucher_redemption
          WHERE customer_id IS NOT NULL AND voucher_id IS NOT NULL)
)
SELECT *, customers_both * (SELECT count(DISTINCT customer_id) FROM holdings) / (customers_a * customers_b) AS lift,
       customers_both / (customers_a + customers_b - customers_both) AS jaccard
FROM (SELECT a.voucher_id AS voucher_a, b.voucher_id AS voucher_b, a.customers AS customers_a,
             b.customers AS customers_b, count(*) AS customers_both
      FROM holdings a JOIN holdings b ON a.customer_id = b.customer_id AND a.voucher_id < b.voucher_id
      GROUP BY ALL)
