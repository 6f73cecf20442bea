SELECT cart_id, voucher_code, recorded_on AS voucher_use_date FROM codes
