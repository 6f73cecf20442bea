SELECT cart_id AS redeem_order_id, voucher_code AS redeem_voucher_code,
       if(transaction_id IS NULL, 'voucher_unused', 'voucher_used') AS voucher_status,
       trimmed_id AS used_transaction_id, weight AS total_discount,
       round(part + sign(part) * 1e-9, 2) + 0 AS allocated_net_sales
FROM (SELECT *, weight / nullif(round(sum(weight) OVER (PARTITION BY transaction_id), 9), 0)
                * ifnull(sales_after_discount, 0) AS part
      FROM spent)
