SELECT store_code, transaction_id, brand, store_name, store_type
FROM voucher_sales LEFT JOIN store_branch USING (store_code)
