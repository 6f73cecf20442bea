SELECT redeem_order_id, redeem_voucher_code, used_transaction_id FROM fact WHERE redeem_voucher_code IS NULL
