SELECT sold_on AS used_date, brand, count(*) AS vouchers, ifnull(sum(s.voucher_discount), 0) AS voucher_discount,
       max(s.voucher_discount) AS largest_discount
FROM sales s LEFT JOIN (SELECT store_code, min(brand) AS brand FROM store_branch GROUP BY store_code) USING (store_code)
WHERE transaction_id IS NOT NULL AND sold_on IS NOT NULL
GROUP BY sold_on, brand
