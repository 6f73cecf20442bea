SELECT key_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
       if(distinct_rows = 1, 'resend', 'conflict') AS kind
FROM (SELECT 'voucher_redemption.cart_id', cart_id::VARCHAR, to_json(t) FROM voucher_redemption t
      UNION ALL SELECT 'voucher_history.voucher_id', voucher_id::VARCHAR, to_json(t) FROM voucher_history t
      UNION ALL SELECT 'voucher_codes.cart_id', cart_id::VARCHAR, to_json(t) FROM voucher_codes t
      UNION ALL SELECT 'voucher_codes.voucher_code', voucher_code, to_json(t) FROM voucher_codes t
      UNION ALL SELECT 'voucher_sales.voucher_code', voucher_code, to_json(t) FROM voucher_sales t
      UNION ALL SELECT 'store_branch.store_code', store_code, to_json(t) FROM store_branch t
     ) keyed(key_name, key_value, whole_row)
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value HAVING count(*) > 1
