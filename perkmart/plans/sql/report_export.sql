SELECT ifnull(COLUMNS(['redeem_date', 'voucher_use_date', 'redeem_order_id', 'redeem_promotion_name',
                       'redeem_voucher_code', 'voucher_status', 'used_transaction_id',
                       'used_store_name'])::VARCHAR, ''),
       sales_after_discount
FROM (SELECT redeem_date, voucher_use_date, redeem_order_id, redeem_promotion_name, redeem_voucher_code,
             voucher_status, used_transaction_id, used_store_name, sales_after_discount FROM fact)
