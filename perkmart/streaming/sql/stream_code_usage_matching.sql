SELECT cart_id, c.voucher_code, if(count(trimmed_id) > 0, 'voucher_used', 'voucher_unused') AS voucher_status,
       count(DISTINCT trimmed_id) AS transactions, min(sold_on) AS first_used_date
FROM voucher_codes c LEFT JOIN sales s ON s.voucher_code = c.voucher_code AND s.transaction_id IS NOT NULL
WHERE cart_id IS NOT NULL AND c.voucher_code IS NOT NULL
GROUP BY cart_id, c.voucher_code
