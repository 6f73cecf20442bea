SELECT transaction_id, store_code, voucher_code, voucher_discount,
       CASE WHEN voucher_code IS NULL THEN 'no_code'
            WHEN voucher_code IN (SELECT voucher_code FROM voucher_codes) THEN 'unpaid_code'
            WHEN folded IN (SELECT folded FROM voucher_codes JOIN trimmed_texts ON text = voucher_code)
                THEN 'misspelled_code'
            ELSE 'unknown_code' END AS reason
FROM voucher_sales s LEFT JOIN trimmed_texts ON text = voucher_code
WHERE NOT EXISTS (FROM voucher_codes c JOIN voucher_redemption USING (cart_id) WHERE c.voucher_code = s.voucher_code)
