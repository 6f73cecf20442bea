WITH builds AS (
    SELECT is_first, cart_id, c.voucher_code, transaction_id,
           ifnull(sales_after_discount, 0) * weight
               / nullif(round(sum(weight) OVER (PARTITION BY is_first, transaction_id), 9), 0) AS earned
    FROM (VALUES (true), (false)) builds(is_first)
    CROSS JOIN voucher_redemption
    JOIN voucher_codes c USING (cart_id)
    LEFT JOIN weighted_sales s ON s.voucher_code = c.voucher_code AND (NOT is_first OR sold_on < '2025-07-01')
    WHERE c.voucher_code IS NOT NULL
)
SELECT cart_id, voucher_code,
       if(count(transaction_id) FILTER (is_first) > 0, 'voucher_used', 'voucher_unused') AS first_status,
       ifnull(sum(earned) FILTER (is_first), 0) AS first_net_sales,
       if(count(transaction_id) FILTER (NOT is_first) > 0, 'voucher_used', 'voucher_unused') AS voucher_status,
       ifnull(sum(earned) FILTER (NOT is_first), 0) AS net_sales
FROM builds GROUP BY cart_id, voucher_code
