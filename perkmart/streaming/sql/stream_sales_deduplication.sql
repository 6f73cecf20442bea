SELECT DISTINCT trimmed_id AS transaction_id, customer_id, sold_on AS transaction_date, store_code, ref_no,
       sales_after_discount, qty, voucher_code, voucher_discount
FROM sales
