SELECT store_code, ref_no, voucher_code, ifnull(voucher_discount, 0) AS voucher_discount,
       promo AS promotion_code_discount, weight AS total_discount
FROM weighted_sales
