WITH staged(view_name, row_count, dates) AS (
    SELECT 'stg_voucher_redemption', count(*), count(paid_on) + count(created_on) FROM redemptions
    UNION ALL SELECT 'stg_voucher_codes', count(*), count(recorded_on) FROM codes
    UNION ALL SELECT 'stg_promocode_discount', count(*), 0 FROM promocode_discount
    UNION ALL SELECT 'stg_bucket_sales', count(*), 0 FROM bucket_sales
    UNION ALL SELECT 'stg_customer_history', count(*), count(consented_on) FROM versions
    UNION ALL SELECT 'stg_voucher_history', count(*), 0 FROM voucher_history
    UNION ALL SELECT 'stg_store_branch', count(*), 0 FROM store_branch
)
SELECT unnest([1, 2]) AS reading, *, NULL::BIGINT AS used_rows, NULL::DOUBLE AS voucher_discount FROM staged
UNION ALL SELECT 1, 'stg_voucher_sales', 0, 0, NULL, NULL
UNION ALL SELECT 2, 'stg_voucher_sales', count(*), count(iso_sold_on), NULL, NULL FROM sales
UNION ALL SELECT 1, 'voucher_sales_fact', count(*), NULL, 0, 0
    FROM voucher_redemption LEFT JOIN voucher_history USING (voucher_id) LEFT JOIN voucher_codes USING (cart_id)
UNION ALL SELECT 2, 'voucher_sales_fact', count(*), NULL, count(transaction_id), ifnull(sum(voucher_discount), 0)
    FROM linked
