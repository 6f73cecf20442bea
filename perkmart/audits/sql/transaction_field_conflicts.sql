SELECT trimmed_id AS transaction_id, field_name, count(DISTINCT [value]) AS distinct_values,
       count(*) - count(value) AS null_rows, count(*) AS sale_rows
FROM (SELECT trimmed_id,
             COLUMNS(['customer_id', 'transaction_date', 'store_code', 'ref_no', 'sales_after_discount', 'qty'])::VARCHAR
      FROM sales WHERE trimmed_id IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (trimmed_id))))
GROUP BY trimmed_id, field_name HAVING distinct_values > 1
