SELECT cart_id, customer_id, voucher_code, recorded_on AS voucher_use_date
FROM voucher_redemption LEFT JOIN codes USING (cart_id)
