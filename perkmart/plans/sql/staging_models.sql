WITH staged_cells(table_name, column_name, value) AS (
    SELECT 'voucher_redemption', name, value FROM (
        SELECT paid_on::VARCHAR AS payment_date, created_on::VARCHAR AS date_create,
               COLUMNS('_id|_number|_cost')::VARCHAR FROM redemptions
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'voucher_codes', name, value FROM (
        SELECT cart_id::VARCHAR AS cart_id, voucher_code, recorded_on::VARCHAR AS voucher_use_date FROM codes
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'voucher_sales', name, value FROM (
        SELECT COLUMNS(* EXCLUDE (transaction_date, trimmed_id, iso_sold_on, sold_on))::VARCHAR,
               iso_sold_on::VARCHAR AS transaction_date FROM sales
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer_history', name, value FROM (
        SELECT COLUMNS('_id')::VARCHAR, account_status, consent, consented_on::VARCHAR AS consent_date FROM versions
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'promocode_discount', name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM promocode_discount)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'bucket_sales', name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM bucket_sales)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'voucher_history', name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM voucher_history)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'store_branch', name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM store_branch)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cell.table_name) AS row_count,
       count(cell.table_name) - count(value) AS null_count,
       count(DISTINCT if(value = '-0.0', '0.0', value)) AS distinct_count,
       (min(value) FILTER (column_name LIKE '%date%'))::DATE AS min_date,
       (max(value) FILTER (column_name LIKE '%date%'))::DATE AS max_date
FROM (SELECT table_name, unnest(wanted) AS column_name FROM manifest)
LEFT JOIN staged_cells cell USING (table_name, column_name)
GROUP BY ALL
