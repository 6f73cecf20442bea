SELECT cart_id, voucher_code, transaction_id, spender_id,
       if(transaction_id IS NULL, 'voucher_unused', 'voucher_used') AS voucher_status
FROM spent
