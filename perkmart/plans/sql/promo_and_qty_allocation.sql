SELECT transaction_id, voucher_code, promo AS promo_total, weight AS total_discount,
       weight / nullif(round(sum(weight) OVER (PARTITION BY transaction_id), 9), 0) AS share,
       share * promo AS allocated_promo, share * ifnull(qty, 0) AS allocated_qty
FROM weighted_sales WHERE transaction_id IS NOT NULL
