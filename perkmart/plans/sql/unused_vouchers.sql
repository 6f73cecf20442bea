SELECT COLUMNS('^(redeem_.*|voucher_use_date|consent_date)$') FROM fact WHERE used_transaction_id IS NULL
