SELECT voucher_id, cart_id, voucher_name, promotion_name_en
FROM voucher_redemption LEFT JOIN voucher_history USING (voucher_id)
