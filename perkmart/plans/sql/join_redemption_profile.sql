SELECT customer_id, cart_id, consented_on AS consent_date
FROM voucher_redemption LEFT JOIN profiles USING (customer_id)
