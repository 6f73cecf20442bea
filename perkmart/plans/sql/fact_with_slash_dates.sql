SELECT cart_id AS redeem_order_id, voucher_code AS redeem_voucher_code, trimmed_id AS used_transaction_id,
       paid_on::VARCHAR AS redeem_date, sold_on::VARCHAR AS used_date,
       strftime(sold_on, '%Y-%m') AS used_month, (sold_on - paid_on)::INT AS days_to_use
FROM linked
