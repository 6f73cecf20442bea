SELECT * FROM voucher_history
